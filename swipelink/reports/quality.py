"""Linkage reports: candidate volume, match quality and parameter sensitivity."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    col,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    struct,
    when,
)

from swipelink.config import DEFAULT_CONFIG, DEFAULT_RULE, Band, LinkConfig, MatchRule
from swipelink.functions import times
from swipelink.operators.enrich import enrich_entries
from swipelink.operators.filters import filter_matchable, filter_score
from swipelink.operators.matching import (
    ENTRY_MATCH_COLUMNS,
    VISIT_MATCH_COLUMNS,
    best_match_join,
    find_top_matches,
)
from swipelink.operators.ranking import sample_per_group
from swipelink.operators.sites import is_at_matched_lounge
from swipelink.operators.time_band import count_in_band
from swipelink.plans.linkage import link_entries
from swipelink.reports.review import best_scores
from swipelink.workspace import materialize, materialize_all

# Subtotal label for all sites or all months. Site keys are lowercase, so it cannot collide with one.
ALL = "ALL"


def entry_month() -> Column:
    """Return a prepared entry's month, formatted as ``yyyy-MM``."""
    return times.format_month(col("entry_day")).alias("entry_month")


def candidate_load_profile(
    entries: DataFrame, visits: DataFrame, band: Band = DEFAULT_RULE.band
) -> DataFrame:
    """Count candidate pairs per hour exactly, without generating them, so cost scales with the input row count."""
    candidate_counts = count_in_band(filter_matchable(entries), visits, band)
    entry_count = col("entries")
    candidates = col("candidates")
    return candidate_counts.groupBy(
        times.time_bucket_start(col("entry_datetime"), 3600).alias("hour_start")
    ).agg(
        F.sum(entry_count).alias("entries"),
        F.sum(entry_count * candidates).alias("pairs"),
        F.max(candidates).alias("max_candidates"),
        F.sum(when(candidates == 0, entry_count).otherwise(0)).alias("entries_without"),
    )


def threshold_band_sweep(
    entries: DataFrame,
    visits: DataFrame,
    band_minutes: Sequence[int] = (5, 15, 30),
    thresholds: Sequence[int] = (55, 62, 70, 80, 90, 100),
    rule: MatchRule = DEFAULT_RULE,
) -> DataFrame:
    """Count matches for each combination of time band and score threshold.

    An entry's best visit does not depend on the threshold, and the widest band contains the others, so one search
    covers every combination. Other qualifying pairs, which grow quadratically with traffic, are never materialized.
    """
    visits = visits.select(
        "visit_id", *VISIT_MATCH_COLUMNS, isnotnull("card_no").alias("has_card")
    )
    entries, visits = materialize_all(
        filter_matchable(entries).select("entry_id", *ENTRY_MATCH_COLUMNS), visits
    )

    *narrower, widest = sorted(set(band_minutes))
    loosest = rule.with_band(replace(rule.band, minutes=widest)).with_threshold(
        min(thresholds)
    )
    top_matches = filter_score(
        find_top_matches(entries, visits, loosest, narrower_minutes=narrower),
        loosest.threshold,
    )
    # Add a placeholder row per band so that combinations with no matches still appear in the result.
    bands = entries.sparkSession.range(1).select(
        explode(lit(list(band_minutes))).alias("band_minutes")
    )
    padded = bands.unionByName(top_matches, allowMissingColumns=True)

    def count_matches(threshold: int) -> Column:
        accepted = col("score") >= threshold
        matches = count(when(accepted, col("visit_id")))
        with_card = count_if(accepted & col("has_card"))
        return struct(
            lit(threshold).alias("threshold"),
            matches.alias("matches"),
            with_card.alias("with_card"),
        )

    per_visit = padded.groupBy("band_minutes", "visit_id").agg(
        array(*map(count_matches, thresholds)).alias("tallies")
    )
    threshold_counts = per_visit.select("band_minutes", inline("tallies"))
    return threshold_counts.groupBy("band_minutes", "threshold").agg(
        F.sum("matches").alias("matches"),
        count_if(col("matches") > 0).alias("visits_used"),
        F.sum("with_card").alias("matches_with_card"),
    )


def match_rate_rollup(
    entries: DataFrame, visits: DataFrame, config: LinkConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute match rate and mean score by site and month, with subtotals for each and a grand total."""
    linked = link_entries(entries, visits, config)
    entry_scores = linked.select(
        col("entry_site").alias("site_key"),
        entry_month(),
        "score",
        is_at_matched_lounge().alias("same"),
    )
    totals = entry_scores.cube("site_key", "entry_month").agg(
        count("*").alias("entries"),
        count("score").alias("matches"),
        count_if("same").alias("same_site_matches"),
        (count("score") / count("*")).alias("match_rate"),
        avg("score").alias("mean_score"),
    )
    return totals.fillna(ALL, ["site_key", "entry_month"])


def score_quantiles(
    entries: DataFrame,
    visits: DataFrame,
    rule: MatchRule = DEFAULT_RULE,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
) -> DataFrame:
    """Estimate monthly percentiles of the entries' best scores, accepted or not, to within 0.1% rank error."""
    scores = best_scores(filter_matchable(entries), visits, rule)
    monthly = scores.groupBy(
        times.format_month(col("entry_datetime").cast("date")).alias("entry_month")
    ).agg(
        count("*").alias("entries"),
        percentile_approx(
            "score", [percentile / 100 for percentile in percentiles], 1000
        ).alias("score"),
    )
    monthly = monthly.withColumn("percent_point", lit(list(percentiles)))
    return monthly.select(
        "entry_month", "entries", inline(arrays_zip("percent_point", "score"))
    )


def estimate_match_rate(
    entries: DataFrame,
    visits: DataFrame,
    rule: MatchRule = DEFAULT_RULE,
    per_month: int = 2000,
    seed: int = 0,
) -> DataFrame:
    """Estimate each month's match rate by matching a sample of its entries against all visits."""
    with_month = entries.select(
        "entry_id", "entry_name", *ENTRY_MATCH_COLUMNS, entry_month()
    )
    sample = materialize(
        sample_per_group(with_month, ["entry_month"], "entry_id", per_month, seed)
    )
    enriched = enrich_entries(
        sample,
        best_match_join(sample, visits.select("visit_id", *VISIT_MATCH_COLUMNS), rule),
    )
    return enriched.groupBy("entry_month", col("group_rows").alias("entries")).agg(
        count("*").alias("sampled"), (count("score") / count("*")).alias("match_rate")
    )
