"""Scores must not depend on how pairs are batched. All names are synthetic."""

import random
import tracemalloc

import numpy as np
import pytest
from swipelink.functions.subsequence import PackedTexts
from tests import brute_force
from tests.helpers import rows


@pytest.mark.parametrize("length", [63, 64, 65])
def test_partial_ratios_at_byte_boundary_lengths(length):
    rng = random.Random(length)
    a, b = ("".join(rng.choices("AB", k=length)) for _ in "ab")
    assert PackedTexts([a, b]).partial_ratios(
        np.array([0]), np.array([1])
    ).tolist() == [brute_force.partial(a, b)]


def test_partial_ratios_do_not_allocate_float64_matrices():
    rng = random.Random(1)
    texts = PackedTexts(
        [
            "".join(rng.choices("ABDEILNORS", k=length))
            for length in (19, 20)
            for _ in range(80)
        ]
    )
    left = np.repeat(np.arange(80), 80)
    right = np.tile(np.arange(80, 160), 80)
    tracemalloc.start()
    try:
        texts.partial_ratios(left, right)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 2 << 20
