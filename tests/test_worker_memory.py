"""Test executor Python memory usage, which is bounded by the worker count and peak memory per worker."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa

from swipelink.config import DEFAULT_RULE
from swipelink.operators.prepare import prepare_entries, prepare_visits
from swipelink.operators.similar_pairs import SimilarityCondition, _search


def test_full_tile_search_stays_within_memory_limit():
    rng, rows_per_side = random.Random(4), 1500
    # Synthetic names.
    names = [
        " ".join("".join(rng.choices("ABDEILNORS", k=6)) for _ in "12")
        for _ in range(2 * rows_per_side)
    ]
    batch = pa.record_batch(
        {
            "id": range(2 * rows_per_side),
            "name": names,
            "_is_left": [True, False] * rows_per_side,
        }
    )
    condition = SimilarityCondition(
        "name", "name", tuple(DEFAULT_RULE.weights), floor=0, best=1, tie_break=("id",)
    )
    tracemalloc.start()
    try:
        match_count = sum(
            len(scores)
            for *_, scores in _search(
                batch, np.zeros(2 * rows_per_side, int), condition
            )
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert match_count == rows_per_side and peak_bytes < 64 << 20
