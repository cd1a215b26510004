"""Test that linkage shuffles only the required rows and columns, and that per-task sort size stays bounded."""

import re
from datetime import date, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from swipelink.queries.jobs import reconcile_outputs
from swipelink.queries.tables import DESK, PASS, table_path
from swipelink.sources.parquet import repartition_across_cores, count_write_tasks
from tests.helpers import make_dense_logs, rows


@pytest.mark.parametrize(
    ("rows_per_group", "dealt_out"), [(1_000, False), (64_000, True)]
)
def test_repartitions_only_when_row_groups_leave_cores_idle(
    spark, tmp_path, rows_per_group, dealt_out
):
    pq.write_table(
        pa.table({"entry_id": range(64_000)}),
        tmp_path / "log.parquet",
        row_group_size=rows_per_group,
    )
    # Lower the minimum split size so this file is split like one of several hundred megabytes.
    spark.conf.set("spark.sql.files.openCostInBytes", 1024)
    try:
        log_df = spark.read.parquet(f"{tmp_path}/log.parquet")
        assert (repartition_across_cores(log_df, "entry_id") is not log_df) == dealt_out
    finally:
        spark.conf.unset("spark.sql.files.openCostInBytes")


def test_output_searches_shuffle_only_matching_and_audit_columns(
    spark, tmp_path, monkeypatch, capsys
):
    for table_name, log_df in zip((DESK, PASS), make_dense_logs(spark, 10)):
        log_df.selectExpr("*", "TIMESTAMP_NTZ '2025-03-11' AS loaded_at").write.parquet(
            table_path(str(tmp_path), table_name)
        )
    dataframe_cls = type(spark.range(0))
    checkpoint = dataframe_cls.checkpoint

    def explain_and_checkpoint(df):
        df.explain("formatted")
        return checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", explain_and_checkpoint)
    assert rows(
        reconcile_outputs(spark, str(tmp_path)), "daily_rows", "audit_rows", "in_step"
    ) == {(10, 10, True): 1}
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput (.*)", capsys.readouterr().out, re.MULTILINE
    )
    shuffled_columns = [
        set(re.findall(r"(\w+)#", names))
        for names in exchange_inputs
        if "_slot" in names and "_is_left" in names
    ]
    match_columns = {
        f"{side}_{column}"
        for side in ("entry", "visit")
        for column in ("id", "datetime", "name", "key")
    }
    assert (
        shuffled_columns
        == [match_columns | {"entry_day", "card_no", "_slot", "_is_left"}] * 2
    )


def test_rows_per_write_task_do_not_grow_with_daily_volume(spark):
    def rows_per_task(rows_per_day: int) -> float:
        partition_sizes = {
            date(2025, 1, 1) + timedelta(day): rows_per_day for day in range(365)
        }
        return sum(partition_sizes.values()) / count_write_tasks(spark, partition_sizes)

    assert rows_per_task(120_000) <= rows_per_task(20_000)
