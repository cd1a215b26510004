"""Queries for site names, the site crosswalk and site diagnostics derived from matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swipelink.config import DEFAULT_CONFIG
from swipelink.operators import sites
from swipelink.operators.matching import best_match_join
from swipelink.queries.tables import (
    parsed_logs,
    prepared_logs,
    standard_matches,
    materialized_logs,
)
from swipelink.reports import sites as reports


def site_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each log's distinct site keys per day, with their row counts and first ids."""
    return sites.site_vocabulary(*prepared_logs(spark, data_dir))


def site_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each day's desk sites to the most similar visit site label that day, or '' if none is similar enough."""
    crosswalk = sites.site_crosswalk(*prepared_logs(spark, data_dir)).fillna(
        "", "matched_lounge"
    )
    return crosswalk.selectExpr(
        "entry_day", "entry_site AS site_key", "matched_lounge", "site_score AS score"
    )


def fuzzy_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the desk sites that match a same-day visit site label, with that label and its score."""
    return site_crosswalk(spark, data_dir).dropna(subset="score")


def apply_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every eligible entry with its site key and that day's matched label, or '' if there is none."""
    enriched = sites.with_matched_lounge(*prepared_logs(spark, data_dir))
    return enriched.selectExpr(
        "entry_id", "entry_day", "entry_site AS site_key", "matched_lounge"
    )


def site_crosswalk_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the daily crosswalk into validity periods showing when a site's label changed or stopped matching."""
    return reports.crosswalk_history(site_crosswalk(spark, data_dir))


def site_map_from_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each desk site's label from the visits matched to its entries."""
    return reports.site_map_from_matches(standard_matches(spark, data_dir))


def visit_feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges in which a site has entries but no visits in the pass log."""
    entries, visits = materialized_logs(spark, data_dir)
    site_map = reports.site_map_from_matches(best_match_join(entries, visits))
    return reports.visit_feed_outages(entries, visits, site_map, DEFAULT_CONFIG.year)


def site_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the clock offset between visit and desk timestamps per site and month."""
    return reports.site_clock_offsets(*prepared_logs(spark, data_dir))


def site_spelling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster similar site spellings across both logs, using the most frequent as the canonical name."""
    return reports.site_spelling_clusters(*parsed_logs(spark, data_dir))
