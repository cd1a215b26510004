"""End-to-end tests for the linkage job: supported input schemas, validation errors and written outputs."""

import logging
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import expr, lit

from swipelink import (
    LinkConfig,
    MissingColumnError,
    NoCommonYearError,
    Outputs,
    publish,
)
from swipelink.cli import main
from swipelink.operators.prepare import prepare_entries, prepare_visits
from swipelink.plans.validation import quarantine
from swipelink.sources import parquet
from tests.helpers import (
    DEFAULT_ENTRY,
    make_entry_log,
    files_under,
    collect_as_map,
    rows,
    make_visit_log,
)

TEN_O_CLOCK = datetime(2025, 3, 10, 10)


@pytest.mark.parametrize(
    ("side", "column"), [(0, "entry_date"), (1, "time"), (1, "name")]
)
def test_missing_column_fails_before_writing(side, column, spark, tmp_path):
    logs = [make_entry_log(spark, {}), make_visit_log(spark, {})]
    logs[side] = logs[side].drop(column)
    with pytest.raises(MissingColumnError, match=f"no column {column}"):
        publish(*logs, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_logs_without_common_year_fail_before_writing(spark, tmp_path):
    with pytest.raises(NoCommonYearError):
        publish(
            make_entry_log(spark, {}),
            make_visit_log(spark, {"time": "2024-03-10"}),
            str(tmp_path),
        )
    assert not list(tmp_path.iterdir())


def test_write_failure_fails_job(spark, tmp_path):
    (tmp_path / "a_file").touch()
    with pytest.raises(Py4JJavaError):
        publish(
            make_entry_log(spark, {}),
            make_visit_log(spark, {}),
            str(tmp_path / "a_file"),
        )


def test_rerun_overwrites_only_affected_daily_and_audit_partitions(spark, tmp_path):
    days = ["2024-03-10", "2025-03-10", "2025-03-11"]
    entries = make_entry_log(
        spark, *({"entry_date": day} for day in [*days, "2023-03-10"])
    )
    publish(
        entries,
        make_visit_log(spark, *({"time": f"{day} 10:00"} for day in days)),
        str(tmp_path),
        LinkConfig(year=None),
    )
    unaffected_partitions = [
        tmp_path / "daily/entry_day=2025-03-10",
        tmp_path / "audit/audit_year=2024",
    ]
    files_before = list(map(files_under, unaffected_partitions))

    publish(
        entries.filter("entry_id = 3"),
        make_visit_log(spark, {"name": "Boris Okafor"}),
        str(tmp_path),
    )

    outputs = Outputs(spark, str(tmp_path))
    assert collect_as_map(outputs.read_daily(), "entry_id", "card_no") == {
        1: "P1",
        2: "P1",
        3: None,
    }
    assert (
        all(files_before)
        and list(map(files_under, unaffected_partitions)) == files_before
    )
    assert rows(outputs.read_audit(), "entry_day", "card_no") == {
        (days[0], "P1"): 1,
        (days[1], "P1"): 1,
    }
    assert dict(outputs.read_daily().dtypes)["entry_date"] == "timestamp_ntz"

    publish(entries, make_visit_log(spark, {"name": "Boris Okafor"}), str(tmp_path))
    assert outputs.read_audit(2025).isEmpty()
    assert outputs.read_audit(2025).dtypes == outputs.read_audit(2024).dtypes


def test_first_run_without_matches_writes_empty_audit(spark, tmp_path):
    audit = publish(
        make_entry_log(spark, {}),
        make_visit_log(spark, {"name": "Boris Okafor"}),
        str(tmp_path),
    ).read_audit(2025)
    assert audit.isEmpty() and "match_score" in audit.columns


def test_large_daily_partition_is_written_by_multiple_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(parquet, "ROWS_PER_FILE", 100)
    daily = spark.range(1000).selectExpr(
        "id AS entry_id", "date(if(id < 50, '2025-01-01', '2025-01-02')) AS entry_day"
    )
    Outputs(spark, str(tmp_path)).write_daily(daily)
    assert len(files_under(tmp_path / "daily/entry_day=2025-01-01")) == 1
    assert len(files_under(tmp_path / "daily/entry_day=2025-01-02")) > 3


def test_cli_links_logs_without_ids_and_with_capitalised_columns(
    spark, tmp_path, caplog
):
    entry = {name.title(): value for name, value in DEFAULT_ENTRY.items()} | {
        "Card_No": "old",
        "Seat no.": "1A",
        "score": 7,
    }
    pq.write_table(pa.Table.from_pylist([entry]), tmp_path / "entries.parquet")
    (tmp_path / "the visits").mkdir()
    for file_stem, cards in (("b", ["third"]), ("a", ["first", "second"])):
        visits = [
            {
                "Visit_DateTime": TEN_O_CLOCK,
                "Name": "SMITH/ANNA",
                "priority_pass_number": card,
            }
            for card in cards
        ]
        pq.write_table(
            pa.Table.from_pylist(visits),
            tmp_path / "the visits" / f"{file_stem}.parquet",
        )

    input_args = [
        "--entries",
        f"{tmp_path}/entries.parquet",
        "--visits",
        f"{tmp_path}/the visits",
    ]
    assert (
        main(
            [
                "link",
                *input_args,
                "--output",
                f"{tmp_path}/out",
                "--job-name",
                "nightly",
            ],
            spark,
        )
        == 0
    )

    (row,) = Outputs(spark, f"{tmp_path}/out").read_daily().collect()
    assert (row["card_no"], row["Seat no."], row["score"], row["Name"]) == (
        "first",
        "1A",
        7,
        "Anna Smith",
    )
    assert "nightly: 2025-03-10 has 1 rows and 1 matches" in caplog.messages
    assert main(["validate", *input_args], spark) == 0
    assert (
        main(["validate", "--entries", input_args[3], "--visits", input_args[3]], spark)
        == 1
    )


@pytest.mark.parametrize(
    "columns",
    [
        {"time": "1741600800000L"},
        {"time": "TIMESTAMP '2025-03-10 10:00:00Z'"},
        {"timestamp": "'2025-03-10T11:00+01:00'"},
        {"timestamp": "'2025-06-06'", "visit_time": "'2025-03-10 10:00'"},
        {
            "visit_time": "'2025-06-06'",
            "Visit_DateTime": "TIMESTAMP_NTZ '2025-03-10 10:00:00'",
        },
    ],
)
def test_visit_timestamp_schema_variants(columns, spark):
    visits = (
        make_visit_log(spark, {})
        .drop("time")
        .withColumns({name: expr(value) for name, value in columns.items()})
    )
    assert rows(prepare_visits(visits), "visit_datetime") == {(TEN_O_CLOCK,): 1}


def test_visit_site_and_card_schema_variants(spark):
    visits = make_visit_log(spark, {})
    assert rows(
        prepare_visits(visits.withColumn("Lounge_Code", lit(7))), "visit_site"
    ) == {("7",): 1}
    minimal_visits = prepare_visits(visits.drop("airport_code", "priority_pass_number"))
    assert rows(minimal_visits, "visit_site", "card_no") == {("smith/anna", None): 1}
    assert dict(minimal_visits.dtypes)["card_no"] == "string"


@pytest.mark.parametrize(
    "value", ["'2025-03-10T10:00:00+04:00'", "TIMESTAMP '2025-03-10 10:00:00Z'"]
)
def test_entry_log_requires_only_date_column(value, spark, caplog):
    entries = spark.range(1).selectExpr(
        "id AS entry_id", f"{value} AS entry_date", "'Guest' AS type"
    )
    with caplog.at_level(logging.WARNING):
        prepared = prepare_entries(entries)
    assert rows(
        prepared, "entry_datetime", "entry_name", "entry_key", "entry_site"
    ) == {(TEN_O_CLOCK, None, "", ""): 1}
    assert "filters are skipped" in caplog.text


def test_quarantine_preserves_all_raw_columns(spark, tmp_path):
    entries = make_entry_log(spark, {}, {"entry_time": "late"})
    visits = make_visit_log(spark, {"priority_pass_number": "00"})
    quarantine(entries, visits, str(tmp_path))
    assert rows(spark.read.parquet(f"{tmp_path}/entries")) == {
        (*entries.tail(1)[0], "bad_time", "late"): 1
    }
    assert rows(spark.read.parquet(f"{tmp_path}/visits")) == {
        (*visits.first(), "no_card", "00"): 1
    }
