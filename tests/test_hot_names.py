"""Hot-key tests: one name on many rows with distinct timestamps, where enumerating all pairs is infeasible."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from swipelink import Band, best_match_join
from swipelink.config import DEFAULT_RULE
from swipelink.operators.assignment import match_one_to_one, optimal_assignment
from swipelink.operators.similar_pairs import (
    TILE_SCALE,
    SimilarityCondition,
    similar_pairs,
)
from swipelink.operators.time_band import (
    BAND_RANGE_COLUMNS,
    band_blocks,
    count_lower_in_band,
    join_top_candidates_in_band,
    time_band_join,
)
from swipelink.operators.word_matching import match_rare_tokens
from swipelink.plans.strategies import match_nearest_in_time
from swipelink.reports.names import duplicate_entries
from swipelink.reports.quality import threshold_band_sweep
from swipelink.streaming.linking import OverdueEntryMonitor
from tests.helpers import collect_as_map, rows

NUM_ROWS = 50_000
# Rows are 60 milliseconds apart, so a 15-minute band covers this many rows on each side.
BAND_RADIUS_ROWS = 15_000
FIRST = f"greatest(entry_id - {BAND_RADIUS_ROWS}, 0)"
LAST = f"least(entry_id + {BAND_RADIUS_ROWS}, {NUM_ROWS - 1})"


def make_hot_key_log(spark, side: str, name: str, num_rows: int = NUM_ROWS):
    timestamp_expr = "TIMESTAMP_NTZ '2025-07-19 18:00:00' + id * INTERVAL '0.06' SECOND"
    column_exprs = {
        "id": "id",
        "datetime": timestamp_expr,
        "name": "'made up'",
        "key": f"'{name}'",
        "site": "''",
    }
    card_exprs = ["string(id % 2) AS card_no"] if side == "visit" else []
    return spark.range(num_rows).selectExpr(
        *(f"{expr} AS {side}_{column}" for column, expr in column_exprs.items()),
        *card_exprs,
    )


def count_by_condition(df, condition: str) -> dict:
    return {
        outcome: count for outcome, count in rows(df.groupBy(F.expr(condition)).count())
    }


@pytest.fixture(scope="module")
def logs(spark):
    return make_hot_key_log(spark, "entry", "WALKIN"), make_hot_key_log(
        spark, "visit", "WALK IN"
    )


@pytest.mark.parametrize(
    ("operator", "condition", "per_entry"),
    [
        (best_match_join, f"visit_id = {FIRST}", 1),
        (match_nearest_in_time, "visit_id = entry_id", 1),
        (match_one_to_one, "visit_id = entry_id", 1),
    ],
)
def test_fuzzy_matching_handles_hot_key(logs, operator, condition, per_entry):
    assert count_by_condition(operator(*logs), condition) == {
        True: per_entry * NUM_ROWS
    }


def test_duplicate_detection_handles_hot_key(logs):
    actual = duplicate_entries(logs[0])
    assert count_by_condition(
        actual, f"duplicate_of = {FIRST} AND originals = entry_id - {FIRST}"
    ) == {True: NUM_ROWS - 1}


def test_sweep_handles_hot_key(logs):
    actual = threshold_band_sweep(*logs, band_minutes=(5, 15), thresholds=(62,))
    assert collect_as_map(actual, "band_minutes", "matches", "visits_used") == {
        5: (NUM_ROWS, 45_000),
        15: (NUM_ROWS, 35_000),
    }


def test_rare_token_matching_handles_hot_key(spark, logs):
    actual = match_rare_tokens(make_hot_key_log(spark, "entry", "IN WALK"), logs[1])
    assert count_by_condition(actual, f"visit_id = {FIRST}") == {True: NUM_ROWS}


def test_optimal_assignment_with_fewer_visits_than_entries(logs):
    actual = optimal_assignment(logs[0], logs[1].filter("visit_id % 5 != 0"))
    counts = actual.agg(F.count("*"), F.count("visit_id"), count_distinct("visit_id"))
    assert rows(counts) == {(NUM_ROWS, 40_000, 40_000): 1}


def test_overdue_entry_monitor_handles_hot_key(logs, tmp_path):
    entries = logs[0].selectExpr(
        "entry_id", "entry_datetime AS entry_date", "entry_key AS name"
    )
    loaded_at_expr = (
        "visit_datetime + if(visit_id = 0, 1, 48) * INTERVAL '1' HOUR AS loaded_at"
    )
    visits = logs[1].selectExpr(
        "visit_id", "visit_datetime", "visit_key AS name", loaded_at_expr
    )
    job = OverdueEntryMonitor(entries, visits, str(tmp_path))
    job.take_batch(job.stream, 0)
    job.raise_alerts()
    assert count_by_condition(job.read(), f"entry_id > {BAND_RADIUS_ROWS}") == {
        True: NUM_ROWS - BAND_RADIUS_ROWS - 1
    }


def test_tile_returns_only_top_k_candidates(spark):
    entries = make_hot_key_log(spark, "entry", "WALKIN", 1000)
    visits = make_hot_key_log(spark, "visit", "WALK IN", 1000)
    condition = SimilarityCondition(
        "entry_key",
        "visit_key",
        tuple(DEFAULT_RULE.weights),
        62,
        2,
        ("visit_id",),
        BAND_RANGE_COLUMNS,
    )
    actual = similar_pairs(
        band_blocks(entries, visits, Band(), scale=TILE_SCALE), condition
    )
    assert rows(actual, "visit_id") == {(0,): 1000, (1,): 1000}


@pytest.mark.parametrize("band", [Band(), Band(7, same_day=False)])
def test_band_lookups_match_brute_force(spark, band):
    rng = random.Random(5)
    offsets = (
        timedelta(minutes=rng.randint(-50, 50), microseconds=rng.choice([0, 0, 1, -1]))
        for _ in range(300)
    )
    records = [
        (row_id, datetime(2025, 1, 1) + offset, rng.choice("aaab"))
        for row_id, offset in enumerate(offsets)
    ]
    visits = spark.createDataFrame(
        records, "visit_id long, visit_datetime timestamp_ntz, card_no string"
    )
    entries = visits.selectExpr(
        "visit_id AS entry_id", "visit_datetime AS entry_datetime"
    )
    top_three, top_two_cards = (
        rows(
            join_top_candidates_in_band(entries, visits, ["visit_id"], band, **options),
            "entry_id",
            "visit_id",
        )
        for options in ({"places": 3}, {"places": 2, "unlike": "card_no"})
    )
    lower_counts = Counter(
        collect_as_map(count_lower_in_band(entries, visits, band), "entry_id", "lower")
    )

    pairs = Counter()
    for entry_id, entry_ts, _ in records:
        in_band = (
            row
            for row in records
            if abs(row[1] - entry_ts) <= timedelta(minutes=band.minutes)
        )
        candidates = [
            (visit_id, card)
            for visit_id, visit_ts, card in in_band
            if visit_ts.date() == entry_ts.date() or not band.same_day
        ]
        other_card_candidates = [
            row for row in candidates if row[1] != candidates[0][1]
        ]
        assert all((entry_id, visit_id) in top_three for visit_id, _ in candidates[:3])
        assert all(
            (entry_id, visit_id) in top_two_cards
            for visit_id, _ in candidates[:1] + other_card_candidates[:1]
        )
        assert lower_counts[entry_id] == sum(
            visit_id < entry_id for visit_id, _ in candidates
        )
        pairs.update((entry_id, visit_id) for visit_id, _ in candidates)
    assert top_three <= pairs and top_two_cards <= pairs
