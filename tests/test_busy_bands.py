"""Dense time bands with many distinct names: candidate pairs grow quadratically, but materialized rows must not."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import product

import pytest

from swipelink import best_match_join, link_records
from swipelink.config import Band, LinkConfig, MatchRule
from swipelink.learning.unlabelled import count_agreement_patterns
from swipelink.operators import joins
from swipelink.operators.prepare import prepare_entries, prepare_visits
from swipelink.plans.reconciliation import reconcile_outputs
from swipelink.reports.quality import threshold_band_sweep
from swipelink.sources.parquet import merged_partitions
from swipelink.streaming.linking import BestMatchTracker
from tests.brute_force import name_score
from tests.helpers import (
    make_dense_logs,
    make_entry_log,
    collect_as_map,
    rows,
    make_visit_log,
)

NUM_PEOPLE = 60


def prepared(spark):
    entries, visits = make_dense_logs(spark, NUM_PEOPLE)
    return prepare_entries(entries), prepare_visits(visits)


def brute_force_best_matches(entries, visits, band_minutes: int) -> dict:
    visit_rows = rows(visits, "visit_id", "visit_datetime", "visit_key")
    best_matches = {}
    for entry_id, entry_ts, entry_key in rows(
        entries, "entry_id", "entry_datetime", "entry_key"
    ):
        candidates = [
            (visit_id, visit_key)
            for visit_id, visit_ts, visit_key in visit_rows
            if abs(visit_ts - entry_ts).total_seconds() <= band_minutes * 60
        ]
        neg_score, visit_id = min(
            (-name_score(entry_key, visit_key), visit_id)
            for visit_id, visit_key in candidates
        )
        best_matches[entry_id] = visit_id, -neg_score
    return best_matches


def test_distinct_names_are_matched_without_deduplication(
    spark, crowded, busy, stored_rows
):
    entries, visits = prepared(spark)
    actual = collect_as_map(
        best_match_join(entries, visits), "entry_id", "visit_id", "score"
    )
    assert actual == brute_force_best_matches(entries, visits, 15)
    assert max(stored_rows) < NUM_PEOPLE


def test_tile_replication_grows_at_most_linearly(spark, monkeypatch):
    monkeypatch.setattr(joins, "TILE_ROWS", 64)
    monkeypatch.setattr(
        joins, "TILES_PER_TASK", 16 / spark.sparkContext.defaultParallelism
    )

    def count_replicated_rows(num_rows: int) -> int:
        left, right = (
            spark.range(num_rows).selectExpr("0 AS block", f"id AS {name}")
            for name in "ab"
        )
        return sum(
            side.count()
            for side in joins.BlockJoin(left, right, ["block"], tile_scale=4).sides()
        )

    assert count_replicated_rows(8192) <= 4 * count_replicated_rows(2048)


@pytest.mark.parametrize("band", [Band(), Band(7, same_day=False)])
def test_agreement_patterns_are_counted_without_materializing_replicated_rows(
    spark, crowded, stored_rows, band
):
    rng = random.Random(3)
    names = ["ANNA SMITH", "ANNA KING", "BORIS SMITH", "SMITH", "-"]
    timestamps = (
        datetime(2025, 3, 10) + timedelta(minutes=rng.randint(-25, 25))
        for _ in range(2 * NUM_PEOPLE)
    )
    records = [
        (ts, rng.choice(names), rng.choice(["north", "harbour"])) for ts in timestamps
    ]
    entry_rows = (
        {
            "entry_date": f"{ts:%F}",
            "entry_time": f"{ts:%T}",
            "name": name,
            "lounge": site,
        }
        for ts, name, site in records[::2]
    )
    visit_rows = (
        {"time": str(ts), "name": name, "airport_code": site}
        for ts, name, site in records[1::2]
    )
    logs = prepare_entries(make_entry_log(spark, *entry_rows)), prepare_visits(
        make_visit_log(spark, *visit_rows)
    )

    expected = Counter(
        (
            *(
                entry_name != "-" and entry_name.split()[i] == visit_name.split()[i]
                for i in (0, -1)
            ),
            abs(entry_ts - visit_ts).seconds <= 300,
            entry_site == visit_site,
        )
        for (entry_ts, entry_name, entry_site), (
            visit_ts,
            visit_name,
            visit_site,
        ) in product(records[::2], records[1::2])
        if abs(entry_ts - visit_ts).seconds <= band.seconds
        and (entry_ts.date() == visit_ts.date() or not band.same_day)
    )
    actual = rows(count_agreement_patterns(*logs, LinkConfig(rule=MatchRule(band))))
    assert {row[:4]: row[4] for row in actual} == expected
    assert max(stored_rows) <= NUM_PEOPLE


def test_upsert_does_not_shuffle_existing_rows(spark, tmp_path, capsys):
    existing = spark.range(100).selectExpr("id", "'old' AS value", "'2025-03' AS month")
    existing.write.partitionBy("month").parquet(f"{tmp_path}/log")
    changes = spark.range(98, 101).selectExpr(
        "id", "'new' AS value", "'2025-03' AS month"
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        merged = merged_partitions(changes, f"{tmp_path}/log", ["id"], "month")
        merged.explain()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "hashpartitioning" not in capsys.readouterr().out
    assert rows(merged, "value") == {("old",): 98, ("new",): 3}


def test_sweep_does_not_materialize_pairs(spark, busy, stored_rows):
    entries, visits = prepared(spark)
    expected = Counter()
    for minutes in (2, 15):
        best_matches = brute_force_best_matches(entries, visits, minutes).values()
        for threshold in (40, 62, 100):
            matched_ids = [
                visit_id for visit_id, score in best_matches if score >= threshold
            ]
            expected[
                minutes,
                threshold,
                len(matched_ids),
                len(set(matched_ids)),
                len(matched_ids),
            ] = 1
    assert (
        rows(threshold_band_sweep(entries, visits, (2, 15), (40, 62, 100))) == expected
    )
    assert max(stored_rows) <= NUM_PEOPLE


def test_dense_day_outputs_reconcile_and_rows_are_materialized_once(
    spark, busy, stored_rows
):
    entries, visits = make_dense_logs(spark, NUM_PEOPLE)
    linked = link_records(entries, visits)
    reconciliation = reconcile_outputs(
        prepare_entries(entries), linked.daily, linked.audit
    )
    assert rows(reconciliation, "daily_rows", "audit_rows", "in_step") == {
        (NUM_PEOPLE, NUM_PEOPLE, True): 1
    }
    # Entries, visits and matches are each materialized once.
    assert [count for count in stored_rows if count >= NUM_PEOPLE] == [NUM_PEOPLE] * 3


def test_dense_batch_is_matched_without_extra_materialization(
    spark, busy, stored_rows, tmp_path
):
    job = BestMatchTracker(*make_dense_logs(spark, NUM_PEOPLE), str(tmp_path))
    job.take_batch(job.stream, 0)
    assert collect_as_map(
        job.read(), "entry_id", "visit_id", "score"
    ) == brute_force_best_matches(*prepared(spark), 15)
    # The batch, the rows for the days it covers, and the matches are each materialized once.
    assert [count for count in stored_rows if count >= NUM_PEOPLE] == [
        2 * NUM_PEOPLE,
        2 * NUM_PEOPLE,
        NUM_PEOPLE,
    ]
