"""Tests for the all-pairs time-band join: edge-case correctness and per-pair cost."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest

from swipelink.config import Band
from swipelink.operators import joins
from swipelink.operators.time_band import band_blocks, gap_micros, time_band_join
from swipelink.queries.catalog import all_queries
from tests.helpers import rows


def make_edge_case_log(seed: int) -> list:
    """Generate (id, timestamp) rows on band boundaries around midnights and a DST gap, with duplicates and a null."""
    rng = random.Random(seed)
    base_timestamps = [
        datetime(1970, 1, 1),
        datetime(2025, 3, 9, 2),
        datetime(9999, 1, 1),
    ] * 20
    offsets = (
        timedelta(minutes=rng.randint(-30, 30), microseconds=rng.choice([0, 0, 1, -1]))
        for _ in base_timestamps
    )
    records = [
        (rng.randrange(50), ts + offset) for ts, offset in zip(base_timestamps, offsets)
    ]
    return [*records, *records[:5], (99, None)]


@pytest.mark.parametrize(
    ("band", "tile_rows"), [(Band(), joins.TILE_ROWS), (Band(7, same_day=False), 1)]
)
@pytest.mark.parametrize("few_copies", [False, True])
def test_pairs_and_gaps_match_brute_force_on_edge_cases(
    spark, monkeypatch, band, tile_rows, few_copies
):
    monkeypatch.setattr(joins, "TILE_ROWS", tile_rows)
    entries = spark.createDataFrame(
        make_edge_case_log(1), "entry_id long, entry_datetime timestamp_ntz"
    )
    visits = spark.createDataFrame(
        make_edge_case_log(2), "visit_id long, visit_datetime timestamp_ntz"
    )
    expected = Counter(
        (entry, visit, *[(visit_ts - entry_ts) // timedelta(microseconds=1)] * 2)
        for entry, entry_ts in make_edge_case_log(1)
        for visit, visit_ts in make_edge_case_log(2)
        if entry_ts
        and visit_ts
        and abs(visit_ts - entry_ts) <= timedelta(minutes=band.minutes)
        if visit_ts.date() == entry_ts.date() or not band.same_day
    )
    pairs = time_band_join(entries, visits, band, with_gap=True, few_copies=few_copies)
    assert pairs.columns == [*entries.columns, *visits.columns, "gap_micros"]
    assert (
        rows(pairs.select("entry_id", "visit_id", "gap_micros", gap_micros()))
        == expected
    )


def test_plan_has_no_decimal_or_timestamp_arithmetic_after_join(
    spark, data_dir, capsys
):
    all_queries()["time_band_join"](spark, data_dir).explain()
    post_join_plan = capsys.readouterr().out.partition("SortMergeJoin")[0]
    assert "gap_micros" in post_join_plan
    assert "decimal" not in post_join_plan and "_datetime" not in post_join_plan


def test_shuffled_row_count_scales_linearly_with_input(spark, monkeypatch):
    monkeypatch.setattr(joins, "TILE_ROWS", 256)
    monkeypatch.setattr(
        joins, "TILES_PER_TASK", 16 / spark.sparkContext.defaultParallelism
    )

    def count_shuffled_rows(n_rows: int) -> int:
        timestamp_expr = "TIMESTAMP_NTZ '2025-07-19 18:05:00'"
        logs = (
            spark.range(n_rows).selectExpr(
                f"id {prefix}_id", f"{timestamp_expr} {prefix}_datetime"
            )
            for prefix in ("entry", "visit")
        )
        return sum(
            side.count() for side in band_blocks(*logs, Band(), few_copies=True).sides()
        )

    assert count_shuffled_rows(100) == 300
    assert count_shuffled_rows(4096) <= 4 * count_shuffled_rows(1024)
