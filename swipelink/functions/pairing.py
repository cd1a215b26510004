"""One-to-one bipartite matching within a group of competing candidates small enough for a single Spark task.

Visits are sorted by name and time, so those with the same name in an entry's time band form a contiguous range. The
solvers work only on these ranges, in flat arrays: n entries and n visits with one name need n ranges, not n^2 pairs.
"""

from __future__ import annotations

from heapq import heappop, heappush
from itertools import count, groupby
from typing import NamedTuple

import numpy as np

from swipelink.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

UNASSIGNED = -1
# Reassignment gains at or below this tolerance are treated as floating-point error.
_EPSILON = 1e-10


class CandidateRanges(NamedTuple):
    """Entry ``entries[i]`` can match any visit in ``[starts[i], stops[i])`` with score ``scores[i]``.

    Entries are indexed from 0 in id order. Ranges are non-empty and sorted by entry.
    """

    entries: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    scores: np.ndarray

    def lowest(self, range_idx: int, values: np.ndarray) -> int:
        """Return the index of the first visit with the minimum value in the range."""
        return (
            self.starts[range_idx]
            + values[self.starts[range_idx] : self.stops[range_idx]].argmin()
        )


def best_first(runs: CandidateRanges, visit_ids: np.ndarray) -> np.ndarray:
    """Greedily match one-to-one by descending score, then entry id and visit id. Return each visit's assigned range."""
    ranks = np.argsort(np.argsort(visit_ids)).astype(float)
    assignments = np.full(len(visit_ids), UNASSIGNED)
    is_matched = np.zeros(len(runs.entries), bool)
    order = np.argsort(-runs.scores, kind="stable")
    for (_, entry), tied in groupby(
        order, lambda idx: (runs.scores[idx], runs.entries[idx])
    ):
        if not is_matched[entry]:
            visit, range_idx = min(
                ((runs.lowest(idx, ranks), idx) for idx in tied),
                key=lambda pair: ranks[pair[0]],
            )
            if ranks[visit] < np.inf:
                assignments[visit], is_matched[entry], ranks[visit] = (
                    range_idx,
                    True,
                    np.inf,
                )
    return assignments


def best_total(runs: CandidateRanges, visit_ids: np.ndarray) -> np.ndarray:
    """Find a maximum-weight matching using shortest augmenting paths. Return each visit's assigned range."""
    solver = _AssignmentSolver(runs, len(visit_ids))
    # Any insertion order is optimal. Adding high scores and early time bands first keeps reassignments rare.
    sorted_entries = runs.entries[np.lexsort((runs.stops, -runs.scores))]
    for entry in sorted_entries[
        np.sort(np.unique(sorted_entries, return_index=True)[1])
    ]:
        solver.add(entry)
    return solver.holders


class _AssignmentSolver:
    """Maintain an optimal assignment of the entries added so far, and the visit prices (duals) that certify it."""

    def __init__(self, runs: CandidateRanges, visits: int) -> None:
        self.holders = np.full(visits, UNASSIGNED)
        self._runs = runs
        self._first_runs = np.append(0, np.cumsum(np.bincount(runs.entries)))
        self._seats = np.full(len(runs.entries), UNASSIGNED)
        self._prices = np.zeros(visits)
        # Effective prices used by the search: strictly positive for assigned visits, and infinite once explored.
        self._asking = np.zeros(visits)

    def add(self, entry: int) -> None:
        """Add an entry and reassign along the augmenting path that increases the total score the most."""
        cost, visit, explored = self._search(entry)
        for explored_visit, (path_cost, _) in explored.items():
            self._prices[explored_visit] += cost - path_cost
            self._asking[explored_visit] = max(
                self._prices[explored_visit], np.finfo(float).tiny
            )
        if visit != UNASSIGNED and self.holders[visit] != UNASSIGNED:
            self._seats[self._runs.entries[self.holders[visit]]] = UNASSIGNED
        while visit != UNASSIGNED:
            self.holders[visit] = explored[visit][1]
            path_entry = self._runs.entries[self.holders[visit]]
            self._seats[path_entry], visit = visit, self._seats[path_entry]

    def _search(
        self, new_entry: int
    ) -> tuple[float, int, dict[int, tuple[float, int]]]:
        """Return the shortest path's cost and last visit, plus the cost and predecessor range of each explored visit.

        If the last visit is already assigned, its entry becomes unmatched. It is UNASSIGNED if the new entry
        stays unmatched.
        """
        runs = self._runs
        heap = []
        explored = {}
        lifo_counter = count(0, -1)
        min_cost, last_visit = 0.0, UNASSIGNED

        def push_candidate(range_idx: int, base_cost: float) -> None:
            visit = runs.lowest(range_idx, self._asking)
            cost = base_cost - runs.scores[range_idx] + self._asking[visit]
            if cost < min_cost - _EPSILON:
                heappush(
                    heap,
                    (
                        cost,
                        self.holders[visit] != UNASSIGNED,
                        next(lifo_counter),
                        visit,
                        range_idx,
                        base_cost,
                    ),
                )

        def expand_entry(entry: int, base_cost: float) -> None:
            for range_idx in range(*self._first_runs[entry : entry + 2]):
                push_candidate(range_idx, base_cost)

        expand_entry(new_entry, 0.0)
        while heap and heap[0][0] < min_cost - _EPSILON:
            cost, is_assigned, _, visit, range_idx, base_cost = heappop(heap)
            if not is_assigned:
                return cost, visit, explored | {visit: (cost, range_idx)}
            if visit not in explored:
                explored[visit], self._asking[visit] = (cost, range_idx), np.inf
                unassign_cost = (
                    cost + runs.scores[self.holders[visit]] - self._prices[visit]
                )
                if unassign_cost < min_cost - _EPSILON:
                    min_cost, last_visit = unassign_cost, visit
                expand_entry(runs.entries[self.holders[visit]], unassign_cost)
            push_candidate(range_idx, base_cost)
        return min_cost, last_visit, explored
