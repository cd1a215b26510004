"""Learn spelling variations between the logs and use them to score names, including across scripts.

The model is an edit distance with learned costs (after Ristad and Yianilos, "Learning string-edit distance", 1998):
the larger the share of a letter's occurrences that an edit accounts for, the lower its cost. Each training iteration
aligns the confirmed pairs using the current costs and counts their edits with Spark.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, length, ln
from pyspark.sql.types import ArrayType, DoubleType, StringType

from swipelink.functions.alignment import (
    EditCosts,
    compute_edit_operations,
    similarities,
)
from swipelink.functions.name_batch import distinct_pairs, factorize_pairs
from swipelink.functions.similarity import on_batches
from swipelink.functions.text import plain_name
from swipelink.learning.labels import is_held_out
from swipelink.workspace import materialize

# Minimum count and share of a letter's occurrences for an edit to be learned. This limits each letter to
# 1 / MIN_EDIT_SHARE edits, so the cost table scales with the alphabet rather than the data.
MIN_EDIT_COUNT = 2
MIN_EDIT_SHARE = 0.02
# Smoothing pseudocount added to each letter's total to avoid overconfident estimates for rare letters.
PRIOR_COUNT = 2


def learn_edit_costs(labelled_df: DataFrame, iterations: int = 3) -> DataFrame:
    """Fit on confirmed training pairs and return each ``edit`` with its ``occurrences``, ``share`` and ``cost``."""
    confirmed_df = _with_spellings(
        labelled_df.filter(col("same_person") & ~is_held_out())
    )
    num_partitions = labelled_df.sparkSession.sparkContext.defaultParallelism
    pairs_df = (
        confirmed_df.selectExpr("entry_spelling AS a", "visit_spelling AS b")
        .distinct()
        .repartition(num_partitions)
    )
    pairs_df = materialize(pairs_df).filter("a != '' AND b != ''")

    # Initialize by pairing letters at similar relative positions, which works even if the scripts differ.
    char_pairs_df = pairs_df.selectExpr(
        "a", "b", "explode(sequence(1, length(a))) AS at"
    )
    char_pairs_df = char_pairs_df.selectExpr(
        "substr(a, at, 1) AS x",
        "substr(b, int((at - 0.5) * length(b) / length(a)) + 1, 1) AS y",
    )
    edits_df = _with_edit_costs(
        char_pairs_df.selectExpr("concat(least(x, y), greatest(x, y)) AS edit")
    )
    for _ in range(iterations):
        aligned_df = pairs_df.select(
            _best_alignment("a", "b", collect_edit_costs(edits_df), traced=True).alias(
                "edits"
            )
        )
        edits_df = _with_edit_costs(aligned_df.select(explode("edits").alias("edit")))
    return edits_df


def collect_edit_costs(edits_df: DataFrame) -> EditCosts:
    """Collect the output of :func:`learn_edit_costs`, or a saved copy of it, into an edit-to-cost mapping."""
    return dict(edits_df.select("edit", "cost").collect())


def score_spelling(pairs_df: DataFrame, costs: EditCosts) -> DataFrame:
    """Add the normalized spellings of both names, in any script, and their ``learned_score`` from 0 to 100."""
    return _with_spellings(pairs_df).withColumn(
        "learned_score", _best_alignment("entry_spelling", "visit_spelling", costs)
    )


def _with_spellings(pairs_df: DataFrame) -> DataFrame:
    return pairs_df.withColumns(
        {
            f"{side}_spelling": plain_name(col(f"{side}_name"))
            for side in ("entry", "visit")
        }
    )


def _with_edit_costs(edits_df: DataFrame) -> DataFrame:
    counts_df = edits_df.groupBy("edit").agg(count("*").alias("occurrences"))
    letters_df = counts_df.withColumn(
        "letter", expr("explode(array_distinct(array(left(edit, 1), right(edit, 1))))")
    )
    share = col("occurrences") / (
        F.sum("occurrences").over(Window.partitionBy("letter")) + PRIOR_COUNT
    )
    shares_df = (
        letters_df.withColumn("share", share)
        .groupBy("edit", "occurrences")
        .agg(F.max("share").alias("share"))
    )
    learned_df = shares_df.filter(
        (col("occurrences") >= MIN_EDIT_COUNT) & (col("share") > MIN_EDIT_SHARE)
    )
    learned_df = learned_df.filter("edit != repeat(left(edit, 1), 2)")
    return learned_df.withColumn(
        "cost", length("edit") * ln("share") / math.log(MIN_EDIT_SHARE)
    )


def _best_alignment(
    left_col: str, right_col: str, costs: EditCosts, traced: bool = False
) -> Column:
    """Return the similarity of the best alignment of two names, or its edit operations if ``traced`` is set.

    ``left_col`` is tried both as is and with its first word moved to the end, to handle 'Last, First' order.
    Each distinct pair is aligned once per batch.
    """

    def align_batch(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        names, *pair_codes = factorize_pairs(left_batch, right_batch)
        *distinct_codes, inverse_indices = distinct_pairs(*pair_codes)
        left, right = ([names[i] for i in codes] for codes in distinct_codes)
        variants = left, [" ".join(reversed(name.split(" ", 1))) for name in left]
        scores = np.array([similarities(variant, right, costs) for variant in variants])
        if not traced:
            return pa.array(scores.max(axis=0)[inverse_indices])
        best_variants = [
            variants[variant_idx][i]
            for i, variant_idx in enumerate(scores.argmax(axis=0))
        ]
        return pa.array(
            compute_edit_operations(best_variants, right, costs), pa.list_(pa.string())
        ).take(inverse_indices)

    return on_batches(
        align_batch,
        ArrayType(StringType()) if traced else DoubleType(),
        col(left_col),
        col(right_col),
    )
