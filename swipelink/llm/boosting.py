"""Gradient-boosted trees for binary classification, trained with aggregations and scored as one SQL expression.

Each tree level takes one ``groupBy`` that sums the logistic loss gradients and Hessians by node, feature and threshold.
Only that histogram is collected to the driver, and its size depends on the hyperparameters, not the row count.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    col,
    count,
    exp,
    expr,
    lit,
    percentile,
    posexplode,
    when,
    zeroifnull,
)

from swipelink.workspace import materialize

# Gradients and Hessians are summed as integer multiples of this unit, so splits do not depend on row order.
_FIXED_POINT_UNIT = 2.0**-24
_ROWS_PER_TASK = 50_000


@dataclass(frozen=True)
class BoostingParams:
    trees: int = 12
    depth: int = 3
    learning_rate: float = 0.5
    bins: int = 32
    penalty: float = 1.0
    min_gain: float = 0.5
    # Maximum absolute leaf value in log odds, before shrinkage. Newton steps overshoot when a class is rare.
    max_step: float = 4.0


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted model whose SQL ``terms`` sum to the log odds: an intercept, then one CASE expression per tree."""

    terms: tuple[str, ...]

    def probability(self) -> Column:
        return 1 / (1 + exp(-expr(" + ".join(self.terms))))


def fit_boosted_trees(
    train_df: DataFrame,
    features: Sequence[str],
    label: str,
    params: BoostingParams = BoostingParams(),
) -> BoostedTrees:
    """Fit a model to a boolean ``label`` and numeric ``features``, all non-null. With no rows, it predicts 0.5."""
    binned_df = materialize(
        _bin_features(materialize(train_df), features, label, params.bins)
    )
    positive_sum = F.sum(when(col("_label"), col("count")))
    num_distinct, total, positives = binned_df.select(
        count("*"), zeroifnull(F.sum("count")), zeroifnull(positive_sum)
    ).first()
    binned_df = binned_df.coalesce(num_distinct // _ROWS_PER_TASK + 1)

    model = BoostedTrees(
        (_sql_double_literal(math.log((positives + 1) / (total - positives + 1))),)
    )
    for _ in range(params.trees if 0 < positives < total else 0):
        model = BoostedTrees(
            (*model.terms, _grow_tree(binned_df, features, model, params))
        )
    return model


def _bin_features(
    df: DataFrame, features: Sequence[str], label: str, num_bins: int
) -> DataFrame:
    """Round each feature up to its next quantile bin edge, and return the distinct rows with their ``count``."""
    quantiles = lit([i / num_bins for i in range(1, num_bins + 1)])
    bin_edges = df.select(
        *(array_prepend(percentile(name, quantiles), F.min(name)) for name in features)
    ).first()
    bin_exprs = [
        f"array_min(filter(array({', '.join(map(_sql_double_literal, sorted(set(edges or [0]))))}), cut -> cut >= {name})) AS {name}"
        for name, edges in zip(features, bin_edges)
    ]
    return (
        df.selectExpr(*bin_exprs, f"{label} AS _label")
        .groupBy(*features, "_label")
        .count()
    )


def _grow_tree(
    df: DataFrame, features: Sequence[str], model: BoostedTrees, params: BoostingParams
) -> str:
    """Fit the next tree and return it as SQL. The root is node 1, and the children of node n are 2n and 2n + 1."""
    predicted = col("_predicted")
    weight = col("count") / _FIXED_POINT_UNIT
    gradient = (
        F.round((predicted - col("_label").cast("int")) * weight)
        .cast("long")
        .alias("slope")
    )
    hessian = F.round(predicted * (1 - predicted) * weight).cast("long").alias("curve")
    feature_values = posexplode(array(*features)).alias("feature", "cut")
    df = df.withColumn("_predicted", model.probability())

    splits: dict[int, str] = {}
    node_values = {1: 0.0}
    for level in range(params.depth):
        assigned_df = df.withColumn(
            "_node",
            expr(_tree_to_sql(splits, {node: str(node) for node in node_values})),
        )
        active_df = assigned_df.filter(col("_node") >= 2**level).select(
            "_node", gradient, hessian, *features
        )
        histogram = active_df.select("_node", "slope", "curve", feature_values).groupBy(
            "_node", "feature", "cut"
        )
        for node, node_bins in groupby(
            sorted(histogram.sum("slope", "curve").collect()), lambda row: row[0]
        ):
            gain, feature, threshold, left, right = _find_best_split(
                list(node_bins), params
            )
            if gain > params.min_gain:
                splits[node] = (
                    f"{features[feature]} <= {_sql_double_literal(threshold)}"
                )
                node_values |= {2 * node: left, 2 * node + 1: right}
        if max(node_values) < 2 ** (level + 1):
            break
    return _tree_to_sql(
        splits,
        {
            node: _sql_double_literal(params.learning_rate * value)
            for node, value in node_values.items()
        },
    )


def _find_best_split(
    node_bins: list[Row], params: BoostingParams
) -> tuple[float, int, float, float, float]:
    """Return the gain, feature, threshold and left and right Newton steps of a node's best split (first on ties)."""

    def newton_step(gradient: int, hessian: int) -> float:
        return (
            -gradient
            * _FIXED_POINT_UNIT
            / (hessian * _FIXED_POINT_UNIT + params.penalty)
        )

    def loss_reduction(gradient: int, hessian: int) -> float:
        return -gradient * _FIXED_POINT_UNIT * newton_step(gradient, hessian) / 2

    candidates = []
    for feature, feature_bins in groupby(node_bins, lambda row: row[1]):
        _, _, thresholds, gradients, hessians = zip(*feature_bins)
        for num_left, threshold in enumerate(thresholds, 1):
            child_sums = [
                (sum(gradients[side]), sum(hessians[side]))
                for side in (slice(num_left), slice(num_left, None))
            ]
            gain = sum(loss_reduction(*sums) for sums in child_sums) - loss_reduction(
                sum(gradients), sum(hessians)
            )
            clipped_steps = (
                max(-params.max_step, min(newton_step(*sums), params.max_step))
                for sums in child_sums
            )
            candidates.append((gain, feature, threshold, *clipped_steps))
    return max(candidates, key=lambda candidate: candidate[0])


def _tree_to_sql(splits: dict[int, str], leaves: dict[int, str], node: int = 1) -> str:
    if node not in splits:
        return leaves[node]
    left, right = (
        _tree_to_sql(splits, leaves, child) for child in (2 * node, 2 * node + 1)
    )
    return f"CASE WHEN {splits[node]} THEN {left} ELSE {right} END"


def _sql_double_literal(value: float) -> str:
    return f"{float(value)!r}D"
