"""Unsupervised estimation of match probabilities with the Fellegi-Sunter (1969) mixture model."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    expr,
    lit,
    when,
    xxhash64,
)

from swipelink.config import DEFAULT_CONFIG, Band, LinkConfig
from swipelink.functions import times
from swipelink.operators.filters import filter_matchable
from swipelink.operators.sites import with_matched_lounge
from swipelink.operators.time_band import band_blocks
from swipelink.workspace import materialize, materialize_all

AGREEMENT_FLAGS = ["same_first", "same_last", "close_time", "same_site"]
_FLAG_BITS = {flag: 1 << i for i, flag in enumerate(AGREEMENT_FLAGS)}
_FIELDS = ("first", "last", "site")
CLOSE_MINUTES = 5
# Width multiplier for time buckets and tiles. Unlike a join, counting scales with rows per tile rather than pairs.
_TILE_SCALE = 16
# Initial EM parameters: the match prior, P(flag | match) and P(flag | non-match).
INITIAL_PARAMS = (0.1, 0.9, 0.1)
PROBABILITY_BOUNDS = (0.000001, 0.999999)


def count_agreement_patterns(
    entries_df: DataFrame, visits_df: DataFrame, config: LinkConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count candidate ``pairs`` for each observed combination of ``AGREEMENT_FLAGS`` (at most 16 rows)."""

    def select_comparison_fields(df: DataFrame, side: str, site_col: str) -> DataFrame:
        return df.selectExpr(
            f"{side}_id",
            f"{side}_datetime",
            f"nullif(substring_index({side}_key, ' ', 1), '') AS {side}_first",
            f"nullif(substring_index({side}_key, ' ', -1), '') AS {side}_last",
            f"nullif({site_col}, '') AS {side}_site",
        )

    band = config.rule.band
    close_band = replace(band, minutes=min(band.minutes, CLOSE_MINUTES))
    with_lounge_df = with_matched_lounge(
        filter_matchable(entries_df), visits_df, config.site_threshold
    )
    entries_df, visits_df = materialize_all(
        select_comparison_fields(with_lounge_df, "entry", "matched_lounge"),
        select_comparison_fields(visits_df, "visit", "visit_site"),
    )
    counts_df = _count_by_inclusion_exclusion(entries_df, visits_df, band, close_band)
    flags = (
        expr(f"pattern & {bit} > 0").alias(flag) for flag, bit in _FLAG_BITS.items()
    )
    return counts_df.filter("pairs > 0").select(*flags, "pairs")


def _count_by_inclusion_exclusion(
    entries_df: DataFrame, visits_df: DataFrame, band: Band, close_band: Band
) -> DataFrame:
    """Count pairs with *at least* each set of flags, then derive exact pattern counts by inclusion-exclusion.

    Rows are shuffled once, by time tile, and only then exploded into one row per subset of fields they could agree on.
    An entry's visit count is the cumulative count at the end of its band minus the count before the band starts.
    """
    blocks = band_blocks(entries_df, visits_df, band, scale=_TILE_SCALE)
    tiled_entries_df, tiled_visits_df = (
        df.select(
            *blocks.tile,
            f"{side}_datetime",
            *(f"{side}_{field}" for field in _FIELDS),
            lit(side == "visit"),
        )
        for side, df in zip(("entry", "visit"), blocks.sides())
    )
    df = (
        tiled_entries_df.union(tiled_visits_df)
        .toDF(*blocks.tile, "time", *_FIELDS, "is_visit")
        .dropna(subset="time")
    )
    df = df.repartition(blocks.tasks * 2 ** len(_FIELDS), *blocks.tile)
    df = df.withColumn(
        "at", times.micros_between(times.timestamp_literal("1970-01-01"), col("time"))
    )
    for (
        field
    ) in (
        _FIELDS
    ):  # Emit each row once with its value, if not null, and once with '' as a wildcard.
        df = df.withColumn(field, explode(array(field, lit("")))).dropna(subset=field)
    date_keys = [col("time").cast("date")] if band.same_day else []
    # Leading with a hash lets the sort resolve most comparisons without comparing strings.
    agreement_window = Window.partitionBy(
        xxhash64(*blocks.tile, *_FIELDS), *blocks.tile, *_FIELDS, *date_keys
    ).orderBy("at")

    def count_visits_within(time_band: Band) -> Column:
        band_micros = time_band.seconds * 1_000_000
        through_end, before_start = (
            agreement_window.rangeBetween(Window.unboundedPreceding, bound)
            for bound in (band_micros, -band_micros - 1)
        )
        return count_if("is_visit").over(through_end) - count_if("is_visit").over(
            before_start
        )

    counts_df = df.withColumns(
        {"in_band": count_visits_within(band), "close": count_visits_within(close_band)}
    ).filter("NOT is_visit")
    field_mask = sum(
        when(col(field) != "", _FLAG_BITS[f"same_{field}"]).otherwise(0)
        for field in _FIELDS
    )
    sums_df = counts_df.groupBy(field_mask.alias("fields")).agg(
        *(F.sum(name).alias(name) for name in ("in_band", "close"))
    )
    totals_df = sums_df.selectExpr(
        f"stack(2, fields, in_band, fields + {_FLAG_BITS['close_time']}, close) AS (demanded, pairs)"
    )
    candidate_patterns = expr("explode(sequence(0, demanded))")
    submasks_df = totals_df.withColumn("pattern", candidate_patterns).filter(
        "pattern & demanded = pattern"
    )
    signed_count = expr("if(bit_count(demanded - pattern) % 2 = 0, pairs, -pairs)")
    return submasks_df.groupBy("pattern").agg(F.sum(signed_count).alias("pairs"))


def fit_mixture(patterns_df: DataFrame, iterations: int = 20) -> DataFrame:
    """Fit a two-class mixture model by expectation-maximization (EM) and add each pattern's ``match_probability``.

    The pattern counts are sufficient statistics, so the iterations never scan the underlying pairs.
    """
    patterns_df = materialize(patterns_df)
    table = np.array(
        patterns_df.select(*AGREEMENT_FLAGS, "pairs").collect(), float
    ).reshape(-1, len(AGREEMENT_FLAGS) + 1)
    flags, pair_counts = table[:, :-1], table[:, -1]
    match_prior = INITIAL_PARAMS[0]
    flag_probs = np.repeat([INITIAL_PARAMS[1:]], len(AGREEMENT_FLAGS), axis=0).T
    for _ in range(iterations if len(table) else 0):
        likelihoods = np.where(
            flags, flag_probs[:, None], 1 - flag_probs[:, None]
        ).prod(axis=2)
        joint = likelihoods * [[match_prior], [1 - match_prior]]
        expected_counts = joint / joint.sum(axis=0) * pair_counts
        match_prior = np.clip(
            expected_counts[0].sum() / pair_counts.sum(), *PROBABILITY_BOUNDS
        )
        flag_probs = np.clip(
            expected_counts @ flags / expected_counts.sum(axis=1, keepdims=True),
            *PROBABILITY_BOUNDS,
        )

    match_joint = lit(float(match_prior))
    non_match_joint = lit(float(1 - match_prior))
    for flag, (m_prob, u_prob) in zip(AGREEMENT_FLAGS, flag_probs.T.tolist()):
        match_joint *= when(col(flag), m_prob).otherwise(1 - m_prob)
        non_match_joint *= when(col(flag), u_prob).otherwise(1 - u_prob)
    return patterns_df.withColumn(
        "match_probability", match_joint / (match_joint + non_match_joint)
    )
