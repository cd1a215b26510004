"""Evaluate the name score against labelled pairs at every integer threshold.

A score meets an integer threshold if and only if its floor does, so pairs are aggregated into a 101-bin histogram
and the counts for each threshold come from its cumulative sums.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, expr, floor, row_number

from swipelink.config import DEFAULT_RULE, Weights
from swipelink.functions.name_batch import weighted_score
from swipelink.functions.similarity import SIMILARITIES
from swipelink.learning.labels import is_held_out
from swipelink.operators.ranking import top_n_per_group
from swipelink.operators.scoring import score_composite

WEIGHT_COLUMNS = ["set_tenths", "sort_tenths", "partial_tenths"]


def evaluate_match_rule(
    labelled_df: DataFrame, weights: Weights = DEFAULT_RULE.weights
) -> DataFrame:
    """Compute the confusion matrix, precision and recall at each ``threshold`` from 0 to 100."""
    is_match = col("same_person")
    single_row_df = labelled_df.sparkSession.range(1).select()
    counts_df = _count_accepted_pairs(
        score_composite(labelled_df, weights=weights),
        single_row_df,
        {"true": is_match, "false": ~is_match},
    )
    return counts_df.selectExpr(
        "threshold",
        "true_accepts",
        "false_accepts",
        "true_pairs - true_accepts AS false_rejects",
        "false_pairs - false_accepts AS true_rejects",
        "try_divide(true_accepts, true_accepts + false_accepts) AS match_precision",
        "try_divide(true_accepts, true_pairs) AS match_recall",
    )


def tune_weights_threshold(labelled_df: DataFrame) -> DataFrame:
    """Grid search all 66 weight combinations (in tenths), returning the threshold with the best training F1 for each.

    ``test_f1`` is the F1 on the held-out pairs, and ``is_best`` flags the combination with the best training F1.
    """

    def with_weight_grid(df: DataFrame) -> DataFrame:
        df = df.withColumn("set_tenths", expr("explode(sequence(0, 10))"))
        df = df.withColumn("sort_tenths", expr("explode(sequence(0, 10 - set_tenths))"))
        return df.withColumn("partial_tenths", expr("10 - set_tenths - sort_tenths"))

    def f1_score(split: str) -> Column:
        return expr(
            f"zeroifnull(try_divide(2 * {split}_true_accepts, {split}_accepts + {split}_true_pairs))"
        )

    score = weighted_score(
        [col(col_name) / 10.0 for col_name in WEIGHT_COLUMNS], *map(col, SIMILARITIES)
    )
    scored_df = with_weight_grid(score_composite(labelled_df)).withColumn(
        "score", score
    )
    is_match = col("same_person")
    is_test = is_held_out()
    subsets = {
        "train": ~is_test,
        "train_true": ~is_test & is_match,
        "test": is_test,
        "test_true": is_test & is_match,
    }
    counts_df = _count_accepted_pairs(
        scored_df,
        with_weight_grid(labelled_df.sparkSession.range(1)).select(WEIGHT_COLUMNS),
        subsets,
    )
    f1_df = counts_df.select(
        *WEIGHT_COLUMNS,
        "threshold",
        f1_score("train").alias("train_f1"),
        f1_score("test").alias("test_f1"),
    )
    tuned_df = top_n_per_group(f1_df, WEIGHT_COLUMNS, [desc("train_f1"), "threshold"])
    # The weights always sum to 10, so all 66 rows are ranked in a single window partition.
    rank_window = Window.partitionBy(sum(map(col, WEIGHT_COLUMNS))).orderBy(
        *map(desc, ("train_f1", *WEIGHT_COLUMNS))
    )
    return tuned_df.withColumn("is_best", row_number().over(rank_window) == 1)


def _count_accepted_pairs(
    scored_df: DataFrame, param_grid_df: DataFrame, subsets: Mapping[str, Column]
) -> DataFrame:
    """Count total (``<subset>_pairs``) and accepted (``<subset>_accepts``) pairs per grid row and ``threshold``."""
    param_cols = param_grid_df.columns
    binned_df = scored_df.select(
        *param_cols,
        floor("score").alias("bin"),
        *(condition.alias(f"is_{subset}") for subset, condition in subsets.items()),
    )
    # The grid rows add nothing to the counts, but ensure every output row exists even when there are no pairs.
    histogram = binned_df.unionByName(param_grid_df, allowMissingColumns=True).groupBy(
        *param_cols, "bin"
    )
    histogram = histogram.agg(
        *(count_if(f"is_{subset}").alias(f"{subset}_pairs") for subset in subsets)
    )
    return (
        histogram.withColumn("threshold", expr("explode(sequence(0, 100))"))
        .groupBy(*param_cols, "threshold")
        .agg(
            *(
                expr(f"sum(if(bin >= threshold, {subset}_pairs, 0))").alias(
                    f"{subset}_accepts"
                )
                for subset in subsets
            ),
            *(F.sum(f"{subset}_pairs").alias(f"{subset}_pairs") for subset in subsets),
        )
    )
