"""Site reports derived from the logs: label mappings, clock offsets and feed outages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lag,
    lead,
    struct,
)

from swipelink.config import HIGH_CONFIDENCE_SCORE, DEFAULT_CONFIG, Band
from swipelink.functions.times import format_month
from swipelink.operators.components import label_components
from swipelink.operators.filters import filter_matchable
from swipelink.operators.joins import lookup_join
from swipelink.operators.matching import VISIT_MATCH_COLUMNS, limit_duplicate_visits
from swipelink.operators.ranking import lower_median, mode_per_group
from swipelink.operators.text_join import similar_texts
from swipelink.operators.time_band import gap_micros, join_nearest_in_band
from swipelink.workspace import materialize

CLOCK_BAND = Band(minutes=90)


def site_map_from_matches(matches: DataFrame) -> DataFrame:
    """Map each entry site to its most frequent visit site in high-confidence matches. Also resolves site codes."""
    votes = matches.filter(
        (col("score") >= HIGH_CONFIDENCE_SCORE)
        & (col("entry_site") != "")
        & (col("visit_site") != "")
    )
    votes = votes.selectExpr("entry_site AS site_key", "visit_site AS visit_site_key")
    return mode_per_group(votes, ["site_key"], "visit_site_key").withColumn(
        "vote_share", expr("votes / total_votes")
    )


def crosswalk_history(crosswalk: DataFrame) -> DataFrame:
    """Collapse (``entry_day``, ``site_key``, ``matched_lounge``) rows into per-site periods with the same label."""
    site_window = Window.partitionBy("site_key").orderBy("entry_day")
    changed = ~lag("matched_lounge").over(site_window).eqNullSafe(col("matched_lounge"))
    days = crosswalk.withColumns(
        {"changed": changed, "is_last": isnull(lead("entry_day").over(site_window))}
    )
    periods = days.withColumn("period", count_if("changed").over(site_window)).groupBy(
        "site_key", "period"
    )
    return periods.agg(
        F.min("entry_day").alias("first_day"),
        F.max("entry_day").alias("last_day"),
        F.min("matched_lounge").alias("matched_lounge"),
        count("*").alias("days_seen"),
        bool_or("is_last").alias("is_latest"),
    ).drop("period")


def visit_feed_outages(
    entries: DataFrame,
    visits: DataFrame,
    site_map: DataFrame,
    year: int,
    min_entry_days: int = 2,
) -> DataFrame:
    """Find date ranges in ``year`` during which a site has entries but its mapped visit site has no visits.

    Args:
        site_map: Output of :func:`site_map_from_matches`.
    """
    visit_days = visits.groupBy(col("visit_site").alias("visit_site_key")).agg(
        collect_set("visit_day").alias("days")
    )
    # Sentinel dates just outside the year bound the leading and trailing gaps.
    sentinel_days = array(
        expr(f"make_date({year}, 1, 1) - 1"), expr(f"make_date({year}, 12, 31) + 1")
    )
    visit_days = visit_days.select(
        "visit_site_key", explode(concat("days", sentinel_days)).alias("day")
    )
    prev_day = lag("day").over(Window.partitionBy("visit_site_key").orderBy("day"))
    gaps = visit_days.select(
        "visit_site_key",
        (prev_day + 1).alias("first_day"),
        (col("day") - 1).alias("last_day"),
    )
    gaps = lookup_join(
        site_map, gaps.filter("first_day <= last_day"), ["visit_site_key"]
    )

    daily_counts = entries.groupBy(
        col("entry_site").alias("site_key"), "entry_day"
    ).count()
    affected_days = gaps.join(daily_counts, "site_key").filter(
        "entry_day BETWEEN first_day AND last_day"
    )
    outages = affected_days.groupBy(
        "site_key", "first_day", "last_day", "visit_site_key"
    ).agg(count("*").alias("entry_days"), F.sum("count").alias("entries"))
    return outages.filter(col("entry_days") >= min_entry_days)


def site_clock_offsets(
    entries: DataFrame, visits: DataFrame, band: Band = CLOCK_BAND
) -> DataFrame:
    """Compute the exact median gap from an entry to the nearest swipe with the same name key, by site and month."""
    entry_counts = (
        filter_matchable(entries)
        .groupBy(col("entry_key").alias("name"), "entry_datetime")
        .count()
    )
    swipes = limit_duplicate_visits(
        visits.select("visit_id", "visit_day", "visit_site", *VISIT_MATCH_COLUMNS)
    )
    pairs = join_nearest_in_band(
        entry_counts, swipes.withColumnRenamed("visit_key", "name"), band, by=["name"]
    )
    gaps = pairs.select(
        "name",
        col("visit_site").alias("site_key"),
        format_month(col("visit_day")).alias("visit_month"),
        gap_micros().alias("gap"),
        "count",
    )
    medians = lower_median(
        materialize(gaps).filter(col("name") != ""),
        ["site_key", "visit_month"],
        "gap",
        "count",
    )
    return medians.withColumnsRenamed({"total": "pairs", "median": "median_gap_micros"})


def site_spelling_clusters(
    entries: DataFrame,
    visits: DataFrame,
    threshold: float = DEFAULT_CONFIG.site_threshold,
) -> DataFrame:
    """Cluster the site keys of both parsed logs into connected components of similar spellings.

    The most frequent spelling in each cluster becomes its ``main_site_key``.
    """
    keys = entries.select(col("entry_site").alias("site_key")).union(
        visits.select("visit_site")
    )
    sites = materialize(
        keys.groupBy("site_key").agg(count("*").alias("row_count"))
    ).filter(col("site_key") != "")
    left, right = (sites.select(col("site_key").alias(side)) for side in "ab")
    edges = similar_texts(left, right, "a", "b", threshold).filter("a < b")
    members = materialize(label_components(sites, "site_key", edges))
    clusters = members.groupBy("component").agg(
        F.min(struct(-col("row_count"), "site_key"))["site_key"].alias("main_site_key"),
        count("*").alias("spellings"),
    )
    return lookup_join(members, clusters, ["component"]).drop("component")
