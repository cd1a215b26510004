"""Equi-joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from swipelink.workspace import materialize

# Rows per side of a square tile. Blocks with more work than one tile are split into tiles.
TILE_ROWS = 512
# A tile with few rows on one side may have this many times more rows on the other.
TILE_STRETCH = 32
# Maximum factor by which tile size grows with load when a task does not materialize its pairs.
TILE_GROWTH = 8
TILES_PER_TASK = 16
ROWS_PER_TASK = 1_000_000
MAX_TASKS = 200_000
# Blocks are dense above this many pairs per row, plus a fixed allowance below which extra shuffles are not worthwhile.
CROWDED_PAIRS_PER_ROW = 100
CROWDED_ALLOWANCE = 20_000_000
# Deduplication is worth its shuffles if it reduces the pair count by a factor of more than MIN_DEDUP_GAIN,
# or if pairs per row exceed SKEW_THRESHOLD times CROWDED_PAIRS_PER_ROW.
MIN_DEDUP_GAIN = 4
SKEW_THRESHOLD = 100
BROADCAST_BYTES = 32 << 20


class BlockJoin:
    """A skew-aware many-to-many join of two DataFrames, blocked on ``keys``.

    The constructor scans the key columns once to compute and materialize row counts per block. Oversized blocks
    are split into a grid of tiles. Each row is salted by its hash on one axis and replicated along the other,
    so every pair occurs in exactly one tile, tile size is bounded, and tiles are distributed across the cluster.

    With a fixed tile size, replication would grow with the pair count. A ``tile_scale`` above 1 indicates that pairs
    are cheap to evaluate. Tiles then grow as long as each core still gets many of them, which keeps replication
    proportional to the row count. ``widen`` enables this at any scale.

    Attributes:
        tile: The columns of :meth:`sides` that identify a tile.
        columns: The columns of a joined pair.
        derived: Join condition columns derived from the left row, and therefore added only after the shuffle.
        tasks: Task count based on the pair count. Spark's byte-based sizing severely underestimates the work.
        crowded: Whether the blocks are dense, so that comparing every pair costs far more than scanning the rows.
    """

    def __init__(
        self,
        left: DataFrame,
        right: DataFrame,
        keys: Sequence[str],
        tile_scale: int = 1,
        derived: Mapping[str, Column] | None = None,
        widen: bool = False,
    ) -> None:
        tile_size = TILE_ROWS * tile_scale
        block_sizes = _with_split_counts(
            materialize(_count_block_rows(left, right, keys)),
            tile_size,
            tile_size * TILE_STRETCH,
        )
        is_skewed = F.expr("_left_parts > 1 OR _right_parts > 1")
        totals = [
            F.expr(f"coalesce(sum({expr}), 0)")
            for expr in ("lefts + rights", "double(lefts) * rights")
        ]
        row_count, pair_count, skewed_block_count = block_sizes.agg(
            *totals, count_if(is_skewed)
        ).first()

        cores = left.sparkSession.sparkContext.defaultParallelism
        required_tasks = max(
            pair_count / (TILES_PER_TASK * tile_size**2), row_count / ROWS_PER_TASK, 1
        )
        self.tasks = min(math.ceil(required_tasks / cores) * cores, MAX_TASKS)
        self.crowded = (
            pair_count > CROWDED_PAIRS_PER_ROW * row_count + CROWDED_ALLOWANCE
        )
        self.columns = list(dict.fromkeys(left.columns + right.columns))
        self.derived = dict(derived or {})
        self.tile = (
            [*keys, "_left_part", "_right_part"] if skewed_block_count else list(keys)
        )
        self._left = left
        self._right = right
        self._keys = keys
        self._rows, self._pairs = row_count, pair_count
        if (widen or tile_scale > 1) and (
            max_tile_size := int(math.sqrt(pair_count / (cores * TILES_PER_TASK)))
        ) > tile_size:
            block_sizes = _with_split_counts(
                block_sizes,
                min(max_tile_size, tile_size * TILE_GROWTH),
                tile_size * TILE_STRETCH,
            )
        self._grids = (
            block_sizes.filter(is_skewed).drop("lefts", "rights")
            if skewed_block_count
            else None
        )

    def row_tasks(self) -> int:
        """Return a task count based on the row count, for downstream steps that keep about one pair per row."""
        return max(
            math.ceil(self._rows / ROWS_PER_TASK),
            self._left.sparkSession.sparkContext.defaultParallelism,
        )

    def worth_folding(
        self, left_dedup_keys: Sequence[str], right_dedup_keys: Sequence[str]
    ) -> bool:
        """Return whether deduplicating both sides on these columns is worth several extra shuffles.

        For dense blocks this may require another scan, which shuffles only a small HyperLogLog sketch per block.
        """
        if (
            not self.crowded
            or self._pairs > SKEW_THRESHOLD * CROWDED_PAIRS_PER_ROW * self._rows
        ):
            return self.crowded
        key_hashes = self._left.select(
            *self._keys, xxhash64(*left_dedup_keys).alias("lefts")
        ).unionByName(
            self._right.select(
                *self._keys, xxhash64(*right_dedup_keys).alias("rights")
            ),
            allowMissingColumns=True,
        )
        approx_distinct_pairs = F.expr(
            "double(approx_count_distinct(lefts, 0.15)) * approx_count_distinct(rights, 0.15) AS pairs"
        )
        (deduped_pair_count,) = (
            key_hashes.groupBy(*self._keys)
            .agg(approx_distinct_pairs)
            .agg(F.sum("pairs"))
            .first()
        )
        return self._pairs > MIN_DEDUP_GAIN * deduped_pair_count

    def sides(self) -> tuple[DataFrame, DataFrame]:
        """Return both sides of the join, with the rows of oversized blocks replicated to their tiles."""
        if self._grids is None:
            return self._left, self._right
        split_counts = broadcast_if_small(self._grids)
        return (
            _replicate_to_tiles(
                self._left, split_counts, self._keys, own="_left", other="_right"
            ),
            _replicate_to_tiles(
                self._right, split_counts, self._keys, own="_right", other="_left"
            ),
        )

    def join(
        self,
        condition: Column,
        left_columns: dict[str, Column] | None = None,
        right_columns: dict[str, Column] | None = None,
    ) -> DataFrame:
        """Return the pairs that satisfy ``condition``, evaluated inside the join so other pairs are never materialized.

        Args:
            left_columns, right_columns: Additional output columns, computed once per input row after the shuffle.
        """
        left_columns = left_columns or {}
        right_columns = right_columns or {}
        left, right = (
            side.repartition(self.tasks, *self.tile) for side in self.sides()
        )
        left = left.withColumns(self.derived).withColumns(left_columns)
        right = right.withColumns(right_columns)
        return (
            left.hint("merge")
            .join(right, self.tile)
            .filter(condition)
            .select(*self.columns, *left_columns, *right_columns)
        )


def _count_block_rows(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    tagged_rows = left.selectExpr(*keys, "1 AS lefts", "0 AS rights").union(
        right.selectExpr(*keys, "0", "1")
    )
    return tagged_rows.groupBy(*keys).agg(
        F.sum("lefts").alias("lefts"), F.sum("rights").alias("rights")
    )


def _with_split_counts(
    block_sizes: DataFrame, tile_size: int, longest: int
) -> DataFrame:
    def count_splits(own: str, other: str) -> Column:
        tile_width = f"greatest(least({other}, {tile_size}), {math.ceil(tile_size**2 / longest)})"
        return F.expr(f"greatest(ceil({own} * {tile_width} / {tile_size**2}), 1)")

    return block_sizes.withColumns(
        {
            "_left_parts": count_splits("lefts", "rights"),
            "_right_parts": count_splits("rights", "lefts"),
        }
    )


def _replicate_to_tiles(
    df: DataFrame, split_counts: DataFrame, keys: Sequence[str], own: str, other: str
) -> DataFrame:
    # Salt with a row hash rather than a random number so a retried task assigns each row to the same tile.
    salt = pmod(xxhash64(*df.columns), coalesce(f"{own}_parts", lit(1)))
    other_salts = explode(sequence(lit(0), coalesce(f"{other}_parts", lit(1)) - 1))
    return df.join(split_counts, list(keys), "left").select(
        *df.columns, salt.alias(f"{own}_part"), other_salts.alias(f"{other}_part")
    )


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table that scales with it but has few rows per key.

    Adaptive query execution splits a skewed partition only when both sides come directly from a shuffle, and a
    lookup just aggregated by ``keys`` needs none. Adding the key hash to the join keys forces that shuffle.
    Neither side is broadcast, because Catalyst's size estimates do not account for exploded rows or join fan-out.
    """
    key_hash = xxhash64(*keys)
    hashed_df = df.withColumn("_key_hash", key_hash)
    hashed_lookup = lookup.withColumn("_key_hash", key_hash)
    return hashed_df.join(hashed_lookup.hint("merge"), ["_key_hash", *keys], how).drop(
        "_key_hash"
    )


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Materialize and measure a typically small table. Hint a broadcast join if it fits, else a sort-merge join."""
    materialized = materialize(lookup)
    (size_bytes,) = materialized.selectExpr(
        "zeroifnull(sum(octet_length(string(struct(*)))))"
    ).first()
    return materialized.hint("broadcast" if size_bytes <= BROADCAST_BYTES else "merge")
