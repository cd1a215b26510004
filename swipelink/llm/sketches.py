"""Mergeable quantile sketches stored as DataFrame rows (Masson, Rim and Lee, "DDSketch", 2019).

A sketch counts values in logarithmically spaced buckets. Merging sums the counts, so the result does not depend on how
the input was partitioned across tasks or days. A sketch has a few hundred rows regardless of input size.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, col, inline, lit, ln, struct, when

RELATIVE_ERROR = 0.01
_GAMMA = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
# Sentinel bucket index, low enough that its representative value underflows to exactly 0.
_ZERO_BUCKET = -1_000_000


def build_sketches(
    df: DataFrame, keys: Mapping[str, Column], metrics: Mapping[str, Column]
) -> DataFrame:
    """Return a ``count`` per ``keys``, ``metric`` and ``bucket``. Null values are dropped and negatives count as 0."""
    metric_structs = array(
        *(
            struct(lit(name).alias("metric"), expr.alias("value"))
            for name, expr in metrics.items()
        )
    )
    unpivoted_df = df.select(
        *(key.alias(name) for name, key in keys.items()), inline(metric_structs)
    ).dropna(subset="value")
    bucket = when(col("value") > 0, ceil(ln("value") / math.log(_GAMMA))).otherwise(
        _ZERO_BUCKET
    )
    return unpivoted_df.groupBy(*keys, "metric", bucket.alias("bucket")).count()


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches by ``keys`` and metric. The result is identical to a sketch built from the combined values."""
    return sketches.groupBy(*keys, "metric", "bucket").agg(
        F.sum("count").alias("count")
    )


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each sketch's total ``count`` and the requested quantiles, accurate to within :data:`RELATIVE_ERROR`.

    Quantile ``q`` is the smallest value whose cumulative fraction is at least ``q``.
    """
    sketch_window = Window.partitionBy(*keys, "metric")
    cdf = F.sum("count").over(sketch_window.orderBy("bucket")) / F.sum("count").over(
        sketch_window
    )
    bucket_value = 2 * F.pow(lit(_GAMMA), "bucket") / (_GAMMA + 1)
    quantile_cols = (
        F.min(when(col("covered") >= q, bucket_value)).alias(name)
        for name, q in quantiles.items()
    )
    return (
        sketches.withColumn("covered", cdf)
        .groupBy(*keys, "metric")
        .agg(F.sum("count").alias("count"), *quantile_cols)
    )
