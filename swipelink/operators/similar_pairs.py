"""Text similarity join within blocks.

Spark builds the blocks, splits large ones into tiles, and shuffles and sorts the rows. The join condition
is then evaluated on Arrow batches, because materializing every candidate as a Spark row only to discard 99%
of them costs about twenty times as much. Only matching pairs are returned to Spark.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from swipelink.functions.ceiling_table import UpperBoundTable
from swipelink.functions.name_batch import (
    TokenizedNames,
    ScorePrefilter,
    factorize_pairs,
)
from swipelink.operators.joins import BlockJoin
from swipelink.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# The cost per pair is low enough here that tiles can be several times wider than in a plain join.
TILE_SCALE = 4
# Target row count when coalescing small tiles, and the number of candidate pairs generated per chunk.
_BATCH_ROWS = 10_000
_CHUNK_PAIRS = 1 << 18
# Maximum rows per upper-bound table, and the candidates per row at which it pays off; with fewer, it is mostly empty.
_TABLE_ROWS = 128
_MANY_PARTNERS = 48
# Approximate limits on the total table cells held in memory and on the pairs scored at once.
_HELD_CELLS = 1 << 21
_SCORED_PAIRS = 1 << 15


@dataclass(frozen=True)
class SimilarityCondition:
    """Join condition on the similarity of two text columns.

    Attributes:
        a, b: The text columns of the left and right tables.
        weights: The weights of the token-set, token-sort and partial ratios in the score.
        floor: The minimum score for a match.
        best: If given, the maximum number of top-scoring pairs that a tile returns per left row.
        tie_break: With ``best``, non-null right columns that break score ties, in ascending order.
        between: If given, a right column and the two left columns that it must lie between.
        narrower: With ``best``, subranges of ``between``, in the same form. Each left row also gets its top pairs
            in each subrange. Pairs selected in several ranges are deduplicated.
    """

    a: str
    b: str
    weights: tuple[float, float, float]
    floor: float
    best: int | None = None
    tie_break: tuple[str, ...] = ()
    between: tuple[str, str, str] | None = None
    narrower: tuple[tuple[str, str, str], ...] = ()


def similar_pairs(blocks: BlockJoin, condition: SimilarityCondition) -> DataFrame:
    """Return the pairs in each block that satisfy the condition, with their exact ``score``."""
    tile_keys, columns = blocks.tile, blocks.columns
    left_df, right_df = blocks.sides()
    left_columns = set(left_df.columns)
    combined = left_df.selectExpr("*", "true AS _is_left").unionByName(
        right_df.selectExpr("*", "false AS _is_left"), allowMissingColumns=True
    )

    def join_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, tile_ids in _align_batches_to_tiles(batches, tile_keys):
            matches = _search(batch, tile_ids, condition)
            for left, right, scores in (
                _deduplicate_pairs(matches) if condition.narrower else matches
            ):
                values = [
                    batch[name].take(left if name in left_columns else right)
                    for name in columns
                ]
                yield pa.record_batch([*values, scores], names=[*columns, "score"])

    sort_keys = [*tile_keys, *(condition.between or ())[:1]]
    tiles = (
        combined.dropna(subset=tile_keys)
        .repartition(blocks.tasks, *tile_keys)
        .sortWithinPartitions(*sort_keys)
    )
    schema = StructType([combined.schema[name] for name in columns]).add(
        "score", "double"
    )
    return tiles.withColumns(blocks.derived).mapInArrow(join_tiles, schema)


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch], tile_keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch sorted rows on tile boundaries, yielding each batch with its rows' tile ids."""

    def concat_with_tile_ids(
        parts: list[pa.RecordBatch],
    ) -> tuple[pa.RecordBatch, np.ndarray]:
        rows = pa.concat_batches(parts)
        changes = [
            pc.not_equal(rows[name][1:], rows[name][:-1]).to_numpy(zero_copy_only=False)
            for name in tile_keys
        ]
        return rows, np.append(0, np.cumsum(np.any(changes, axis=0)))

    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _BATCH_ROWS:
            rows, tile_ids = concat_with_tile_ids(buffer)
            last_tile_start = int(np.searchsorted(tile_ids, tile_ids[-1]))
            buffer = [rows[last_tile_start:]]
            yield rows[:last_tile_start], tile_ids[:last_tile_start]
    if sum(map(len, buffer)):
        yield concat_with_tile_ids(buffer)


def _search(
    batch: pa.RecordBatch, tile_ids: np.ndarray, condition: SimilarityCondition
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the left row indices, right row indices and scores of matching pairs, in chunks."""
    is_left = batch["_is_left"].to_numpy(zero_copy_only=False)
    left_rows, right_rows = np.flatnonzero(is_left), np.flatnonzero(~is_left)
    starts, counts = _find_candidate_ranges(
        batch, tile_ids, left_rows, right_rows, condition.between
    )
    needs_multiple = (condition.best or 0) > 1 or bool(condition.narrower)
    # An exact match rarely resolves a row that needs multiple pairs, so dense tiles use upper-bound tables instead.
    # After sorting by range start, adjacent rows have most of their candidates in common and share a table.
    if needs_multiple:
        start_order = np.argsort(starts, kind="stable")
        left_rows, starts, counts = (
            left_rows[start_order],
            starts[start_order],
            counts[start_order],
        )
    if (
        condition.narrower
    ):  # Keep a row's ranges adjacent so that the pairs they share are scored once.
        ranges = [
            (starts, counts),
            *(
                _find_candidate_ranges(batch, tile_ids, left_rows, right_rows, subrange)
                for subrange in condition.narrower
            ),
        ]
        starts, counts = (np.column_stack(values).ravel() for values in zip(*ranges))
        left_rows = np.repeat(left_rows, len(ranges))
    left_rows, starts, counts = (
        left_rows[counts > 0],
        starts[counts > 0],
        counts[counts > 0],
    )
    if not len(left_rows):
        return
    # Tokenizing a text costs more than checking many pairs, so first drop right rows outside every candidate range.
    opened, closed = (
        np.bincount(bounds, minlength=len(right_rows) + 1)[:-1]
        for bounds in (starts, starts + counts)
    )
    is_candidate = np.cumsum(opened - closed) > 0
    right_rows, starts = right_rows[is_candidate], np.cumsum(is_candidate)[starts] - 1
    texts, left_codes, right_codes = factorize_pairs(
        batch[condition.a].take(left_rows), batch[condition.b].take(right_rows)
    )
    prefilter = ScorePrefilter(TokenizedNames(texts))
    use_table = np.full(
        len(left_rows), needs_multiple and counts.mean() >= _MANY_PARTNERS
    )
    # With both of these weights nonzero, only an exact match (ignoring outer whitespace) gets the maximum score. A row
    # with exact matches among its candidates is restricted to those, using a copy of the right rows sorted by text.
    if (
        condition.best == 1
        and all(condition.weights[1:])
        and all(text == text.strip() for text in texts)
    ):
        text_order, exact_starts, exact_counts = _find_exact_match_ranges(
            left_codes, right_codes, starts, counts
        )
        has_exact = (exact_counts > 0) & (prefilter.names.word_counts[left_codes] > 0)
        starts, counts = np.where(
            has_exact, len(right_rows) + exact_starts, starts
        ), np.where(has_exact, exact_counts, counts)
        right_rows, right_codes = np.append(
            right_rows, right_rows[text_order]
        ), np.append(right_codes, right_codes[text_order])
        use_table &= ~has_exact
    if condition.best:
        sort_keys = [(name, "ascending") for name in condition.tie_break]
        tie_ranks = np.argsort(
            pc.sort_indices(
                batch.select(condition.tie_break).take(right_rows), sort_keys
            )
        )

    if use_table.any():
        ranges = left_codes[use_table], starts[use_table], counts[use_table]
        for left, right, scores in _best_pairs_by_upper_bounds(
            prefilter, *ranges, right_codes, tie_ranks, condition
        ):
            yield left_rows[use_table][left], right_rows[right], scores
        if use_table.all():
            return
        left_rows, left_codes, starts, counts = (
            values[~use_table] for values in (left_rows, left_codes, starts, counts)
        )

    offsets = np.cumsum(counts) - counts
    for chunk in np.split(
        np.arange(len(left_rows)), np.flatnonzero(np.diff(offsets // _CHUNK_PAIRS)) + 1
    ):
        left = np.repeat(chunk, counts[chunk])
        right = np.arange(len(left)) + np.repeat(
            starts[chunk] - offsets[chunk] + offsets[chunk[0]], counts[chunk]
        )
        matched, scores = _score_pairs(
            prefilter, left, left_codes[left], right_codes[right], condition
        )
        if condition.best:
            ranked = np.lexsort((tie_ranks[right[matched]], -scores, left[matched]))
            ranked = ranked[
                np.arange(len(matched)) - np.searchsorted(left[matched], left[matched])
                < condition.best
            ]
            matched, scores = matched[ranked], scores[ranked]
        yield left_rows[left[matched]], right_rows[right[matched]], scores


def _best_pairs_by_upper_bounds(
    prefilter: ScorePrefilter,
    left_codes: np.ndarray,
    starts: np.ndarray,
    counts: np.ndarray,
    right_codes: np.ndarray,
    tie_ranks: np.ndarray,
    condition: SimilarityCondition,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the top pairs of rows with many candidates, pruning pairs whose score upper bound is too low to rank."""
    thresholds = np.full(len(starts), max(condition.floor, 0), float)

    def merge_top_pairs(
        top_pairs: list[np.ndarray], pairs: list[tuple[np.ndarray, np.ndarray]]
    ) -> list[np.ndarray]:
        left, right = map(np.concatenate, zip(*pairs))
        scores = prefilter.names.scores(
            left_codes[left], right_codes[right], condition.weights
        )
        eligible = scores >= thresholds[left]
        left, right, scores = (
            np.append(old, new[eligible])
            for old, new in zip(top_pairs, (left, right, scores))
        )
        ranked = np.lexsort((tie_ranks[right], -scores, left))
        ranks = 1 + np.arange(len(ranked)) - np.searchsorted(left[ranked], left[ranked])
        at_cutoff = ranked[ranks == condition.best]
        thresholds[left[at_cutoff]] = scores[at_cutoff]
        return [
            values[ranked[ranks <= condition.best]] for values in (left, right, scores)
        ]

    chunks = _iter_upper_bound_chunks(
        UpperBoundTable(prefilter, condition.weights),
        left_codes,
        starts,
        starts + counts,
        right_codes,
    )
    for buffer in _batch_by_size(
        chunks, lambda chunk: chunk.ceilings.size, _HELD_CELLS
    ):
        top_pairs = [np.empty(0, int)] * 3
        # Score each row's most promising pairs first to raise the threshold for the rest. When several pairs are
        # needed, one low score would keep that threshold low, so run a second pass.
        for _ in range(min(condition.best, 2)):
            top_pairs = merge_top_pairs(
                top_pairs,
                [
                    chunk.take_highest(thresholds)
                    for chunk in buffer
                    for _ in range(condition.best)
                ],
            )
        remaining = (pairs for chunk in buffer for pairs in chunk.in_reach(thresholds))
        for pairs in _batch_by_size(
            remaining, lambda pairs: len(pairs[0]), _SCORED_PAIRS
        ):
            top_pairs = merge_top_pairs(top_pairs, pairs)
        buffer.clear()
        yield top_pairs


@dataclass
class _UpperBoundChunk:
    """Score upper bounds for left ``rows`` against the right rows from ``start`` on. ``-inf`` marks excluded pairs."""

    rows: np.ndarray
    start: int
    ceilings: np.ndarray

    def take_highest(self, thresholds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Remove each row's pair with the highest upper bound, and return those that may meet the row's threshold."""
        cells = np.arange(len(self.rows)), self.ceilings.argmax(axis=1)
        eligible = self.ceilings[cells] >= thresholds[self.rows]
        self.ceilings[cells] = -np.inf
        return self.rows[eligible], self.start + cells[1][eligible]

    def in_reach(
        self, thresholds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the pairs whose upper bound meets their row's threshold, in chunks."""
        cells = np.flatnonzero(self.ceilings >= thresholds[self.rows, None])
        for offset in range(0, len(cells), _SCORED_PAIRS):
            row, column = np.divmod(
                cells[offset : offset + _SCORED_PAIRS], self.ceilings.shape[1]
            )
            yield self.rows[row], self.start + column


def _iter_upper_bound_chunks(
    table: UpperBoundTable,
    left_codes: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    right_codes: np.ndarray,
) -> Iterator[_UpperBoundChunk]:
    """Yield chunks of consecutive left rows, each with an upper-bound table spanning just their candidate ranges."""
    chunk_size = np.clip(_HELD_CELLS // (2 * np.max(ends - starts)), 1, _TABLE_ROWS)
    for rows in np.split(
        np.arange(len(starts)), range(chunk_size, len(starts), chunk_size)
    ):
        columns = np.arange(starts[rows].min(), ends[rows].max())
        upper_bounds = table.of(left_codes[rows], right_codes[columns])
        upper_bounds[(columns < starts[rows, None]) | (columns >= ends[rows, None])] = (
            -np.inf
        )
        yield _UpperBoundChunk(rows, columns[0], upper_bounds)


def _batch_by_size(items: Iterator, size_of: Callable, limit: int) -> Iterator[list]:
    """Group items into batches, yielding each batch once its total size reaches the limit."""
    batch, size = [], 0
    for item in items:
        batch.append(item)
        size += size_of(item)
        if size >= limit:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _deduplicate_pairs(
    matches: Iterator[tuple[np.ndarray, ...]],
) -> Iterator[tuple[np.ndarray, ...]]:
    """Deduplicate one batch's top pairs by left and right row index."""
    if chunks := list(matches):
        left, right, scores = map(np.concatenate, zip(*chunks))
        _, unique_indices = np.unique(
            left * (right.max(initial=0) + 1) + right, return_index=True
        )
        yield left[unique_indices], right[unique_indices], scores[unique_indices]


def _score_pairs(
    prefilter: ScorePrefilter,
    rows: np.ndarray,
    a: np.ndarray,
    b: np.ndarray,
    condition: SimilarityCondition,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and scores of qualifying pairs. ``rows`` holds each pair's left row index, ascending."""
    candidates, upper_bounds, estimates = prefilter.in_reach(
        a, b, condition.weights, condition.floor
    )
    rows = rows[candidates]
    scores = np.full(len(candidates), -np.inf)
    thresholds = condition.floor

    def fill_scores(mask: np.ndarray) -> None:
        scores[mask] = prefilter.names.scores(
            a[candidates[mask]], b[candidates[mask]], condition.weights
        )

    if (
        condition.best
    ):  # Score each row's most promising pairs first to raise the threshold for the rest.
        fill_scores(estimates >= _nth_highest(rows, estimates, condition.best))
        thresholds = np.maximum(thresholds, _nth_highest(rows, scores, condition.best))
    fill_scores((scores < 0) & (upper_bounds >= thresholds))
    is_match = scores >= thresholds
    return candidates[is_match], scores[is_match]


def _find_candidate_ranges(
    batch: pa.RecordBatch,
    tile_ids: np.ndarray,
    left_rows: np.ndarray,
    right_rows: np.ndarray,
    between: Sequence[str] | None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each left row's candidate range within the sorted right rows."""
    right_keys = tile_ids[right_rows]
    low = tile_ids[left_rows]
    high = tile_ids[left_rows] + 1
    if between:
        values, min_values, max_values = (
            batch[name].take(rows).to_numpy()
            for name, rows in zip(between, (right_rows, left_rows, left_rows))
        )
        sorted_values = np.sort(values)
        stride = len(right_rows) + 1
        right_keys = right_keys * stride + np.searchsorted(sorted_values, values)
        low, high = low * stride + np.searchsorted(
            sorted_values, min_values
        ), low * stride + np.searchsorted(sorted_values, max_values, "right")
    starts = np.searchsorted(right_keys, low)
    return starts, np.searchsorted(right_keys, high) - starts


def _find_exact_match_ranges(
    left_codes: np.ndarray,
    right_codes: np.ndarray,
    starts: np.ndarray,
    counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the right rows' order by text code, and the start and count of each left row's exact matches in it."""
    text_order = np.argsort(right_codes, kind="stable")
    right_keys = right_codes[text_order] * len(text_order) + text_order
    start_keys = left_codes * len(text_order) + starts
    exact_starts = np.searchsorted(right_keys, start_keys)
    return (
        text_order,
        exact_starts,
        np.searchsorted(right_keys, start_keys + counts) - exact_starts,
    )


def _nth_highest(groups: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Return the n-th highest distinct value in each row's group, or ``-inf``. Groups must be contiguous."""
    starts = np.flatnonzero(np.diff(groups, prepend=-1))
    sizes = np.diff(starts, append=len(groups))
    limit = np.inf
    for _ in range(n):
        limit = np.repeat(
            np.maximum.reduceat(np.where(values < limit, values, -np.inf), starts),
            sizes,
        )
    return limit
