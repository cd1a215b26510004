from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from swipelink.functions.alignment import compute_edit_operations, similarities
from swipelink.functions.ceiling_table import UpperBoundTable
from swipelink.functions.name_batch import TokenizedNames, ScorePrefilter
from swipelink.functions.subsequence import PackedTexts
from tests import brute_force
from tests.helpers import rows

# Small alphabets make shared and repeated tokens likely. The long strings overflow a machine word and a byte counter.
TEXTS = st.lists(
    st.text("AB \t", max_size=9)
    | st.text("ABCa!é王😀 ", max_size=25)
    | st.text("ABC ", min_size=60, max_size=70),
    min_size=1,
    max_size=4,
    unique=True,
)
WEIGHTS = st.sampled_from(
    [(0.5, 0.3, 0.2), (0.0, 1.0, 0.0), (1.0, 0.0, 0.0), (0.0, 0.0, 1.0)]
)
HYPOTHESIS_SETTINGS = settings(deadline=None, database=None, derandomize=True)


def all_pairs(texts: list[str]) -> np.ndarray:
    return np.array(list(product(range(len(texts)), repeat=2))).T


@given(TEXTS)
@settings(HYPOTHESIS_SETTINGS, max_examples=60)
def test_batch_similarities_match_brute_force(texts):
    actual = zip(*TokenizedNames(texts).similarities(*all_pairs(texts)))
    measures = (brute_force.token_set, brute_force.token_sort, brute_force.partial)
    assert list(actual) == [
        tuple(measure(a, b) for measure in measures)
        for a, b in product(texts, repeat=2)
    ]


@given(TEXTS, WEIGHTS, st.sampled_from([0, 50, 62, 85, 100]))
@settings(HYPOTHESIS_SETTINGS, max_examples=500)
def test_prefilter_keeps_all_pairs_meeting_threshold(texts, weights, threshold):
    names = TokenizedNames(texts)
    pairs = all_pairs(texts)
    scores = names.scores(*pairs, weights)
    candidate_indices, upper_bounds, _ = ScorePrefilter(names).in_reach(
        *pairs, weights, threshold
    )
    assert set(np.flatnonzero(scores >= threshold)) <= set(candidate_indices)
    assert np.all(upper_bounds >= scores[candidate_indices])


@given(TEXTS, WEIGHTS)
@settings(HYPOTHESIS_SETTINGS, max_examples=300)
def test_scores_never_exceed_table_upper_bounds(texts, weights):
    names = TokenizedNames(texts)
    indices = np.arange(len(texts))
    upper_bounds = UpperBoundTable(ScorePrefilter(names), weights).of(indices, indices)
    assert np.all(upper_bounds.ravel() >= names.scores(*all_pairs(texts), weights))


def test_prefilter_rejects_dissimilar_names():
    names = TokenizedNames(["ANNA SMITH", "BORIS OKAFOR", "THOMAS NAIN", "ANNA SMYTH"])
    candidate_indices, _, _ = ScorePrefilter(names).in_reach(
        np.zeros(3, int), np.arange(1, 4), (0.5, 0.3, 0.2), 62
    )
    assert candidate_indices.tolist() == [2]


def test_ratios_do_not_truncate_long_strings():
    texts = PackedTexts(["XYZ", "A" * 40_000 + "XYZ"])
    assert texts.partial_ratios(np.array([0]), np.array([1])).tolist() == [100.0]
    assert texts.ratios(np.array([0]), np.array([1])).tolist() == [600 / 40_006]


@given(TEXTS)
@settings(HYPOTHESIS_SETTINGS, max_examples=60)
def test_alignment_without_learned_costs_equals_plain_ratio(texts):
    left, right = zip(*product(texts, repeat=2))
    expected = [brute_force.ratio(a, b) if a and b else 0 for a, b in zip(left, right)]
    assert similarities(left, right, {}) == pytest.approx(expected)


def test_alignment_prefers_low_cost_edits_and_ignores_missing_token():
    pairs_and_costs = ["KARL", "AL XYZ"], ["CARLE", "AL"], {"CK": 0.2, "E": 0.5}
    edits, missing_token_edits = compute_edit_operations(*pairs_and_costs)
    assert similarities(*pairs_and_costs)[0] == pytest.approx(100 * (1 - 0.7 / 8.5))
    assert sorted(edits) == ["AA", "CK", "E", "LL", "RR"]
    assert sorted(missing_token_edits) == ["AA", "LL"]
