"""Skew-resistant per-group ranks, running totals, medians and samples that avoid one task per whole group."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, struct, xxhash64

from swipelink.operators.joins import broadcast_if_small, lookup_join


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int = 1,
    place: str | None = None,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in the column ``place`` if given.

    Spark pushes limits of up to 1,000 into each task before the shuffle, so the final ranking costs no more
    for a large group than for a small one.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    top_rows = df.withColumn("_place", row_number).filter(col("_place") <= n)
    return (
        top_rows.withColumnRenamed("_place", place)
        if place
        else top_rows.drop("_place")
    )


def mode_per_group(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return each group's mode (lowest value on ties), its count as ``votes`` and the group size as ``total_votes``."""
    counts = df.groupBy(*keys, column).agg(count("*").alias("votes"))
    mode = F.min(struct((-col("votes")).alias("rank"), column))[column]
    return counts.groupBy(*keys).agg(
        mode.alias(column),
        F.max("votes").alias("votes"),
        F.sum("votes").alias("total_votes"),
    )


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    value: Column | str,
    into: str,
    stretch: int = 1 << 20,
) -> DataFrame:
    """Add the per-group cumulative sum of ``value``, up to and including each row's integer ``order_by`` value.

    Each group is split into ``order_by`` range buckets of width ``stretch``. Buckets are summed independently,
    and only their totals are brought together to compute each bucket's starting offset.
    """
    bucket_keys = [*keys, "_stretch"]
    bucketed = df.withColumn("_stretch", floor(col(order_by) / stretch))
    totals = bucketed.groupBy(*bucket_keys).agg(F.sum(value).alias("_total"))
    offset = F.sum("_total").over(Window.partitionBy(*keys).orderBy("_stretch")) - col(
        "_total"
    )
    bucket_cumsum = F.sum(value).over(
        Window.partitionBy(*bucket_keys).orderBy(order_by)
    )
    with_offsets = bucketed.join(
        totals.select(*bucket_keys, offset.alias("_before")).hint("merge"), bucket_keys
    )
    return with_offsets.select(
        *df.columns, (col("_before") + bucket_cumsum).alias(into)
    )


def lower_median(
    df: DataFrame, keys: Sequence[str], column: str, weight: str
) -> DataFrame:
    """Return each group's exact weighted lower ``median`` of an integer column, and its ``total`` weight."""
    counts = df.groupBy(*keys, column).agg(F.sum(weight).alias("_weight"))
    totals = counts.groupBy(*keys).agg(F.sum("_weight").alias("total"))
    cumulative = lookup_join(
        running_total(counts, keys, column, "_weight", "_so_far"), totals, keys
    )
    upper_half = cumulative.filter(col("_so_far") * 2 >= col("total"))
    return upper_half.groupBy(*keys, "total").agg(F.min(column).alias("median"))


def sample_per_group(
    df: DataFrame, keys: Sequence[str], row_id: str, size: int, seed: int = 0
) -> DataFrame:
    """Sample ``size`` rows from each group without replacement, or all rows if the group has fewer.

    Adds ``draw_number`` and the exact group size as ``group_rows``. Rows with the lowest hashed id are selected, so
    the result is independent of input order. Rows are prefiltered by hash before ranking; the cutoff has a margin
    of ten standard deviations, which leaves too few rows in less than one in 10**21 groups.
    """
    group_sizes = broadcast_if_small(
        df.groupBy(*keys).agg(count("*").alias("group_rows"))
    )
    unit_hash = xxhash64(row_id, lit(seed)) / 2.0**64 + 0.5
    candidates = df.join(group_sizes, list(keys)).filter(
        unit_hash * col("group_rows") <= size + 10 * math.sqrt(size) + 100
    )
    return top_n_per_group(
        candidates, keys, [unit_hash, row_id], size, place="draw_number"
    )
