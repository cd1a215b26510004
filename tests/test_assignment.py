import random
import subprocess
import sys
from unittest.mock import Mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from swipelink import prepare_entries, prepare_visits
from swipelink.functions import pairing
from swipelink.operators import assignment, auction, rivals
from swipelink.operators.matching import find_scored_pairs
from swipelink.queries import matches
from tests import brute_force
from tests.helpers import make_entry_log, rows, make_visit_log

PAIR_COLUMNS = ("entry_id", "visit_id", "score")


def assert_one_to_one(matching: list[tuple], candidates) -> None:
    assert set(matching) <= set(candidates)
    assert (
        len({pair[0] for pair in matching})
        == len({pair[1] for pair in matching})
        == len(matching)
    )


def run_solver(solver, ranges: list[tuple], visit_ids: list[int]) -> list[tuple]:
    """Run a solver on (entry id, start, stop, score) candidate ranges and return the matched pairs."""
    entry_ids, starts, stops, scores = map(np.array, zip(*sorted(ranges)))
    assigned_ranges = solver(
        pairing.CandidateRanges(
            np.unique(entry_ids, return_inverse=True)[1], starts, stops, scores
        ),
        np.array(visit_ids),
    )
    return [
        (entry_ids[range_idx], visit, scores[range_idx])
        for visit, range_idx in zip(visit_ids, assigned_ranges)
        if range_idx != pairing.UNASSIGNED
    ]


@given(
    st.dictionaries(
        st.tuples(st.integers(0, 6), st.sampled_from([0, 3, 6])),
        st.tuples(
            st.integers(0, 2),
            st.integers(0, 2),
            st.sampled_from([62.0, 70.1, 93.3, 100.0]),
        ),
        min_size=1,
    ),
    st.permutations(range(9)),
)
@settings(deadline=None, database=None, derandomize=True, max_examples=500)
def test_range_solvers_match_brute_force(range_specs, visit_ids):
    ranges = [
        (entry, offset + min(bounds), offset + max(bounds) + 1, score)
        for (entry, offset), (*bounds, score) in range_specs.items()
    ]
    pairs = [
        (entry, visit, score)
        for entry, start, stop, score in ranges
        for visit in visit_ids[start:stop]
    ]
    assert set(
        run_solver(pairing.best_first, ranges, visit_ids)
    ) == brute_force.greedy_matching(pairs)
    matching = run_solver(pairing.best_total, ranges, visit_ids)
    assert_one_to_one(matching, pairs)
    assert sum(pair[2] for pair in matching) == pytest.approx(
        brute_force.max_total_score(pairs)
    )


def test_large_component_matching_is_optimal():
    rng = random.Random(6)
    visit_ids = list(range(1500))
    ranges = [
        (
            entry,
            offset + rng.randrange(3),
            offset + rng.randrange(3, 6),
            rng.choice([62.0, 70.1, 93.3, 100.0]),
        )
        for entry in range(2000)
        for offset in rng.sample(range(0, 1500, 5), 2)
    ]
    pairs = [
        (entry, visit, score)
        for entry, start, stop, score in ranges
        for visit in visit_ids[start:stop]
    ]
    matching = run_solver(pairing.best_total, ranges, visit_ids)
    assert_one_to_one(matching, pairs)
    assert not brute_force.can_improve(pairs, set(matching))


def test_solvers_unpickle_without_package_installed():
    script = "import pickle, sys; sys.modules['swipelink'] = None; pickle.load(sys.stdin.buffer)"
    payload = cloudpickle.dumps(
        [assignment._solve_batch, pairing.best_first, pairing.best_total]
    )
    subprocess.run([sys.executable, "-c", script], input=payload, check=True)


def test_greedy_matching_matches_brute_force_on_full_year(query, sql):
    assert rows(query("match_one_to_one")) == dict.fromkeys(
        brute_force.greedy_matching(rows(sql("filter_score"))), 1
    )


def test_assignment_is_optimal_for_each_day(query, sql):
    candidates = rows(sql("filter_score"), *PAIR_COLUMNS)
    result = query("optimal_assignment")
    assert sorted(result["entry_id"].to_pylist()) == sorted(
        {pair[0] for pair in candidates}
    )
    assert_one_to_one(
        [pair for pair in rows(result, *PAIR_COLUMNS) if pair[1] is not None],
        candidates,
    )
    for day, total in rows(result, "entry_day", "day_total"):
        scores = {
            entry: score or 0
            for entry, entry_day, score in rows(
                result, "entry_id", "entry_day", "score"
            )
            if entry_day == day
        }
        pairs = [pair for pair in candidates if pair[0] in scores]
        assert total == pytest.approx(sum(scores.values()))
        assert not brute_force.can_improve(pairs, set(rows(result, *PAIR_COLUMNS)))


def test_splitting_large_days_into_components_preserves_results(
    spark, data_dir, query, monkeypatch
):
    expected = rows(query("match_one_to_one"))
    monkeypatch.setattr(assignment, "DAY_ROWS", 10)
    assert rows(matches.match_one_to_one(spark, data_dir)) == expected


def test_extracting_mutual_best_or_forced_pairs_preserves_results(spark):
    rng = random.Random(4)
    edges = {
        (
            part,
            f"e{part}-{rng.randrange(3)}",
            f"v{part}-{rng.randrange(3)}",
        ): rng.choice([70.0, 100.0])
        for part in range(150)
        for _ in range(4)
    }
    nodes = sorted({(part, node) for part, *endpoints in edges for node in endpoints})
    members = [node for node in nodes for _ in range(rng.choice([1, 1, 2, 9]))]
    rng.shuffle(members)
    graph = rivals.CandidateGraph(
        spark.createDataFrame(
            [(*edge, edges[edge]) for edge in edges],
            "part long, a string, b string, score double",
        ),
        spark.createDataFrame(
            [(*member, n) for n, member in enumerate(members)],
            "part long, node string, id long",
        ),
    )
    pairs = list(rows(rivals.expand_edges_to_pairs(*graph), *PAIR_COLUMNS))

    extracted_pairs, remaining_graph = rivals.extract_mutual_best_pairs(graph)
    remaining_matches = brute_force.greedy_matching(
        rows(rivals.expand_edges_to_pairs(*remaining_graph), *PAIR_COLUMNS)
    )
    assert len(rows(extracted_pairs)) > len(remaining_matches) > 0
    assert set(
        rows(extracted_pairs)
    ) | remaining_matches == brute_force.greedy_matching(pairs)

    extracted_pairs, remaining_graph = rivals.extract_forced_pairs(graph)
    ranges = [
        (entry, visit, visit + 1, score)
        for entry, visit, score in rows(
            rivals.expand_edges_to_pairs(*remaining_graph), *PAIR_COLUMNS
        )
    ]
    remaining_matches = run_solver(
        pairing.best_total, ranges, list(range(len(members)))
    )
    matching = [*rows(extracted_pairs).elements(), *remaining_matches]
    assert len(matching) > len(remaining_matches) > 0
    assert_one_to_one(matching, pairs)
    assert not brute_force.can_improve(pairs, set(matching))


@pytest.fixture
def too_large_for_a_task(spark, monkeypatch):
    """Build a component over the per-task row limit in which greedy matching leaves one entry unmatched."""
    monkeypatch.setattr(assignment, "DAY_ROWS", 0)
    monkeypatch.setattr(assignment, "COMPONENT_ROWS", 3)
    monkeypatch.setattr(assignment, "STEPS_BETWEEN_SPLITS", 1)
    entries = prepare_entries(make_entry_log(spark, {}, {}, {"name": "Boris Smith"}))
    visits = prepare_visits(make_visit_log(spark, {}, {}, {"name": "Anna"}))
    return entries, visits, rows(find_scored_pairs(entries, visits), *PAIR_COLUMNS)


def test_distributed_greedy_matching_matches_brute_force(too_large_for_a_task):
    entries, visits, pairs = too_large_for_a_task
    assert set(
        rows(assignment.match_one_to_one(entries, visits), *PAIR_COLUMNS)
    ) == brute_force.greedy_matching(pairs)


def test_distributed_assignment_is_optimal(too_large_for_a_task, monkeypatch):
    monkeypatch.setattr(assignment, "auction", Mock(wraps=auction.auction))
    entries, visits, pairs = too_large_for_a_task
    matching = list(rows(assignment.optimal_assignment(entries, visits), *PAIR_COLUMNS))
    assert_one_to_one(matching, pairs)
    assert sum(pair[2] for pair in matching) == pytest.approx(
        brute_force.max_total_score(pairs)
    )
    assert len(matching) > len(brute_force.greedy_matching(pairs))
    assignment.auction.assert_called_once()


def test_multi_block_auction_is_optimal_to_five_decimal_places(spark, monkeypatch):
    monkeypatch.setattr(auction, "BLOCK_OFFERS", 3000)
    rng = random.Random(6)
    scores = [
        score - step * 1e-5 for score in (63, 70.1, 93.3, 100) for step in range(3)
    ]
    # Consecutive entries share a candidate visit, so all 2,400 rows form one connected component.
    visits_by_entry = {
        entry: {entry, entry + 1, *rng.sample(range(entry - 6, entry + 7), 2)}
        for entry in range(1200)
    }
    pairs = [
        (entry, visit, rng.choice(scores))
        for entry, visits in visits_by_entry.items()
        for visit in sorted(visits)
    ]
    timestamp_expr = "TIMESTAMP_NTZ '2025-07-19 18:00:00' + entry_id div 3 * INTERVAL '1' SECOND AS entry_datetime"
    pairs_df = spark.createDataFrame(
        pairs, "entry_id long, visit_id long, score double"
    ).selectExpr("*", timestamp_expr)
    matching = list(rows(auction.auction(pairs_df), *PAIR_COLUMNS).elements())
    assert_one_to_one(matching, pairs)
    assert not brute_force.can_improve(pairs, set(matching))
