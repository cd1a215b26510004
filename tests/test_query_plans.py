"""Test the query plan properties and session configuration that scalability depends on."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from swipelink import best_match_join, link_records
from swipelink.queries.catalog import all_queries
from swipelink.queries.tables import raw_logs
from swipelink.reports.names import duplicate_entries
from swipelink.reports.quality import candidate_load_profile
from swipelink.workspace import (
    LOCAL_FOLDER_VARIABLE,
    materialize,
    new_folder,
    shared_folder,
)
from tests.helpers import rows


@pytest.fixture
def plan(spark, data_dir, capsys):
    def explain(name: str) -> str:
        all_queries()[name](spark, data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_best_match_join_has_two_shuffles_and_one_python_operator(plan):
    operators = re.findall(r"^\(\d+\) (\w+)", plan("best_match_join"), re.MULTILINE)
    assert operators.count("Exchange") == 2
    assert [
        op
        for op in operators
        if re.search("Arrow|Python|Pandas|Cartesian|NestedLoop", op)
    ] == ["MapInArrow"]
    assert "WindowGroupLimit" in operators


def test_band_join_is_equi_join_with_predicate_pushdown_and_column_pruning(plan):
    plan_text = plan("time_band_join")
    assert "SortMergeJoin" in plan_text and not re.search(
        "Cartesian|NestedLoop|Python|Broadcast", plan_text
    )
    for pushed_filter in (
        "EqualTo(card,Priority Pass)",
        "GreaterThanOrEqual(entry_date,2024-12",
        "LessThanOrEqual(time,2026-01",
    ):
        assert pushed_filter in plan_text
    assert (
        "ReadSchema: struct<visit_id:bigint,time:string>" in plan_text
        and "remarks" not in plan_text
    )


def test_wide_rows_are_shuffled_once_by_day(spark, data_dir, capsys):
    link_records(*raw_logs(spark, data_dir)).daily.explain()
    assert re.findall(r"\bExchange (\w+\(\w+)", capsys.readouterr().out) == [
        "hashpartitioning(entry_day"
    ]


def make_burst_log(spark, side: str, name: str, interval_micros: int):
    """Build a log of 200,000 rows within one minute. Pairing two such logs would produce 40 billion pairs."""
    timestamp_expr = f"TIMESTAMP_NTZ '2025-07-19 18:00:00' + id * {interval_micros} * INTERVAL '0.000001' SECOND"
    column_exprs = {
        "id": "id",
        "datetime": timestamp_expr,
        "name": f"'{name}'",
        "key": f"'{name}'",
        "site": "''",
    }
    return spark.range(200_000).selectExpr(
        *(f"{expr} AS {side}_{column}" for column, expr in column_exprs.items())
    )


def test_candidate_counting_avoids_pair_explosion(spark):
    profile = candidate_load_profile(
        make_burst_log(spark, "entry", "A", 300),
        make_burst_log(spark, "visit", "B", 300),
    )
    assert rows(profile, "entries", "pairs") == {(200_000, 200_000**2): 1}


def test_hot_key_and_duplicates_do_not_cause_pair_explosion(spark):
    duplicates = make_burst_log(spark, "entry", "WALK INN", 0).withColumn(
        "entry_id", F.expr("-1 - entry_id")
    )
    matches = best_match_join(
        make_burst_log(spark, "entry", "WALK IN", 300).union(duplicates),
        make_burst_log(spark, "visit", "WALK IN", 300),
    )
    assert rows(matches.groupBy("visit_id").count()) == {(0, 400_000): 1}
    totals = duplicate_entries(duplicates).agg(count("*"), F.sum("originals"))
    assert rows(totals) == {(199_999, 199_999 * 100_000): 1}


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert materialize(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()
    assert new_folder(spark, "trial").startswith(checkpoint_dir) and new_folder(
        spark, "trial"
    ) != new_folder(spark, "trial")


def test_local_mode_falls_back_to_warehouse_dir(monkeypatch):
    monkeypatch.delenv(LOCAL_FOLDER_VARIABLE, raising=False)
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=lambda path: None,
    )
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.sql.warehouse.dir": "file:/tables"}
    )
    assert shared_folder(session) == "file:/tables/swipelink"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
