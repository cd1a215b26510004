"""Test searching dense tiles with score upper-bound tables. All names are synthetic."""

import random
import tracemalloc
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from swipelink.config import DEFAULT_RULE
from swipelink.functions import ceiling_table, name_batch
from swipelink.operators import similar_pairs
from swipelink.operators.similar_pairs import SimilarityCondition, _search

TOP_THREE_CONDITION = SimilarityCondition(
    "name",
    "name",
    tuple(DEFAULT_RULE.weights),
    0,
    3,
    ("id",),
    ("at", "from_30", "to_30"),
)
TWO_RANGE_CONDITION = replace(
    TOP_THREE_CONDITION, floor=40, best=1, narrower=(("at", "from_5", "to_5"),)
)
EDGE_CASE_NAMES = [
    None,
    "",
    "XU",
    "WALK IN",
    "WALKIN",
    "ANNA  ANNA",
    "王 É",
    "DR ANNA SMITH " * 3 + "X",
    "AB BA " * 30 + "XU",
]


def make_random_names(count: int) -> list:
    rng = random.Random(count)
    return [
        " ".join("".join(rng.choices("ABDEGIKLMNORSTU", k=7)) for _ in "12")
        for _ in range(count)
    ]


def tile(names: list) -> pa.RecordBatch:
    """Build a batch of alternating left and right rows within a 100-minute window."""
    rng = random.Random(1)
    minutes = np.sort(rng.choices(range(100), k=len(names)))
    bounds = {
        f"{prefix}_{tolerance}": minutes + sign * tolerance
        for tolerance in (5, 30)
        for prefix, sign in (("from", -1), ("to", 1))
    }
    ids = rng.sample(range(len(names)), len(names))
    names = rng.sample(names, len(names))
    return pa.record_batch(
        {
            "id": ids,
            "name": names,
            "at": minutes,
            "_is_left": np.arange(len(minutes)) % 2 == 0,
            **bounds,
        }
    )


def search(batch: pa.RecordBatch, condition: SimilarityCondition) -> list:
    return sorted(
        pair
        for chunk in _search(batch, np.zeros(len(batch), int), condition)
        for pair in zip(*chunk)
    )


@pytest.mark.parametrize("condition", [TOP_THREE_CONDITION, TWO_RANGE_CONDITION])
def test_candidate_pair_count_grows_subquadratically(condition, monkeypatch):
    distinct_pairs = name_batch.distinct_pairs
    pair_counts = []

    def distinct_pairs_spy(left, right):
        pair_counts[-1] += len(left)
        return distinct_pairs(left, right)

    monkeypatch.setattr(name_batch, "distinct_pairs", distinct_pairs_spy)
    for count in (600, 2400):
        pair_counts.append(0)
        search(tile(make_random_names(count)), condition)
    assert pair_counts[1] < 6 * pair_counts[0]


@pytest.mark.parametrize(
    "condition",
    [
        TOP_THREE_CONDITION,
        TWO_RANGE_CONDITION,
        replace(TWO_RANGE_CONDITION, best=2, weights=(1.0, 0.0, 0.0)),
    ],
)
def test_table_search_matches_list_search_on_edge_case_names(condition, monkeypatch):
    batch = tile(make_random_names(100) + EDGE_CASE_NAMES * 12)
    monkeypatch.setattr(similar_pairs, "_MANY_PARTNERS", np.inf)
    expected = search(batch, condition)
    for limit_name, value in {
        "_MANY_PARTNERS": 0,
        "_TABLE_ROWS": 7,
        "_HELD_CELLS": 2000,
        "_SCORED_PAIRS": 100,
    }.items():
        monkeypatch.setattr(similar_pairs, limit_name, value)
    monkeypatch.setattr(ceiling_table, "_PIECE_CELLS", 300)
    assert search(batch, condition) == expected


@pytest.mark.parametrize(
    "names",
    [make_random_names(4000), ["WALK IN", "WALKIN"] * 2000],
    ids=["strangers", "ties"],
)
def test_table_search_uses_no_more_memory_than_list_search(names, monkeypatch):
    def measure_peak_memory() -> int:
        tracemalloc.start()
        try:
            search(tile(names), TOP_THREE_CONDITION)
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    table_search_peak = measure_peak_memory()
    monkeypatch.setattr(similar_pairs, "_MANY_PARTNERS", np.inf)
    assert table_search_peak <= measure_peak_memory()
