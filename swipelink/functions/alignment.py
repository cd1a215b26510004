"""Weighted edit distance and alignment for batches of string pairs."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby

import numpy as np

from swipelink.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Keys are one character for an insertion or deletion (indel), or two in code point order for a substitution.
# An unlisted edit costs its key length, so with default costs the similarity equals the standard indel ratio.
EditCosts = Mapping[str, float]

# Longer gaps indicate a missing word or a truncated name rather than a spelling variation.
_MAX_GAP_LENGTH = 2
_CHUNK_CELLS = 1 << 21


def similarities(
    left: Sequence[str], right: Sequence[str], costs: EditCosts
) -> np.ndarray:
    """Score each pair 0-100 by edit distance relative to the cost of deleting both strings; 0 if either is empty."""
    heights, widths = (np.fromiter(map(len, side), int) for side in (left, right))
    distances = np.ones(len(left))
    for chunk, matrices in _iter_distance_matrices(left, right, costs):
        pair_idx = np.arange(len(chunk))
        i = heights[chunk]
        j = widths[chunk]
        max_cost = matrices[pair_idx, i, 0] + matrices[pair_idx, 0, j]
        distances[chunk] = np.divide(
            matrices[pair_idx, i, j], max_cost, out=np.ones(len(chunk)), where=i * j > 0
        )
    return np.clip(100 * (1 - distances), 0, 100)


def compute_edit_operations(
    left: Sequence[str], right: Sequence[str], costs: EditCosts
) -> list[list[str]]:
    """Return the edit operations for each pair, with matching characters encoded as identity substitutions."""
    edits_by_pair = {
        idx: _backtrace_edits(left[idx], right[idx], matrix, costs)
        for chunk, matrices in _iter_distance_matrices(left, right, costs)
        for idx, matrix in zip(chunk, matrices)
    }
    return [edits_by_pair[idx] for idx in range(len(left))]


def _iter_distance_matrices(
    left: Sequence[str], right: Sequence[str], costs: EditCosts
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bucket pairs by length and yield each chunk's indices with its :func:`_compute_distance_matrices` result."""
    heights, widths = (1 << np.frexp(list(map(len, side)))[1] for side in (left, right))
    for height, width in set(zip(heights.tolist(), widths.tolist())):
        bucket = np.flatnonzero((heights == height) & (widths == width))
        for chunk in np.array_split(
            bucket, min(len(bucket), 1 + len(bucket) * height * width // _CHUNK_CELLS)
        ):
            yield chunk, _compute_distance_matrices(
                [left[idx] for idx in chunk], [right[idx] for idx in chunk], costs
            )


def _compute_distance_matrices(
    left: list[str], right: list[str], costs: EditCosts
) -> np.ndarray:
    """Compute each pair's matrix of edit distances between prefixes. Each row update is vectorized across pairs."""
    codes = [
        np.array(side).view(np.uint32).reshape(len(side), -1) for side in (left, right)
    ]
    alphabet = np.union1d(*codes)
    a, b = (np.searchsorted(alphabet, side) for side in codes)
    char_idx = {chr(code): idx for idx, code in enumerate(alphabet)}
    indel_costs = np.ones(len(char_idx))
    sub_costs = 2 - 2 * np.eye(len(char_idx))
    for edit, cost in costs.items():
        if edit in char_idx:
            indel_costs[char_idx[edit]] = cost
        elif edit[0] in char_idx and edit[-1] in char_idx:
            sub_costs[char_idx[edit[0]], char_idx[edit[1]]] = sub_costs[
                char_idx[edit[1]], char_idx[edit[0]]
            ] = cost

    matrices = np.zeros((len(a), a.shape[1] + 1, b.shape[1] + 1))
    matrices[:, 0, 1:] = np.cumsum(indel_costs[b], axis=1)
    for row, chars in enumerate(a.T):
        row_costs = matrices[:, row] + indel_costs[chars, None]
        row_costs[:, 1:] = np.minimum(
            row_costs[:, 1:], matrices[:, row, :-1] + sub_costs[chars[:, None], b]
        )
        matrices[:, row + 1] = (
            np.minimum.accumulate(row_costs - matrices[:, 0], axis=1) + matrices[:, 0]
        )
    return matrices


def _backtrace_edits(a: str, b: str, matrix: np.ndarray, costs: EditCosts) -> list[str]:
    i, j, distance = len(a), len(b), matrix.item
    edits = []
    while i and j:
        x, y = a[i - 1], b[j - 1]
        substitution = x + y if x < y else y + x
        sub_distance = distance(i - 1, j - 1) + (
            0 if x == y else costs.get(substitution, 2)
        )
        if sub_distance <= distance(i, j) + 1e-9:
            edit, i, j = substitution, i - 1, j - 1
        elif distance(i - 1, j) + costs.get(x, 1) <= distance(i, j) + 1e-9:
            edit, i = x, i - 1
        else:
            edit, j = y, j - 1
        edits.append(edit)
    runs = (list(run) for _, run in groupby([*edits, *a[:i], *b[:j]], key=len))
    return [
        edit
        for run in runs
        for edit in run
        if len(edit) == 2 or len(run) <= _MAX_GAP_LENGTH
    ]
