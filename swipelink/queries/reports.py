"""Exact and approximate reports on matches, cards and names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from swipelink.operators.matching import best_match_join
from swipelink.operators.prepare import parse_entries, parse_visits, prepare_entries
from swipelink.plans import travellers
from swipelink.queries.tables import (
    AUTUMN_EXTRACT,
    DESK,
    FEEDS,
    KIOSK,
    PASS,
    pruned_logs,
    loaded_before,
    parsed_logs,
    prepared_logs,
    standard_matches,
    materialized_logs,
    read_for_parsing,
)
from swipelink.reports import cards, names, quality, review
from swipelink.workspace import new_folder


def top_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three candidate visits per entry, including those below the threshold."""
    columns = ("entry_id", "place", "visit_id", "score", "card_no", "accepted")
    return review.top_candidates(*pruned_logs(spark, data_dir), columns=columns)


def unmatched_entry_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unmatched entry with the reason and its best rejected candidate."""
    return review.unmatched_entry_reasons(*prepared_logs(spark, data_dir))


def unclaimed_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visits not matched to any entry, with the reason for each."""
    visits = review.unclaimed_visits(*materialized_logs(spark, data_dir))
    return visits.selectExpr(
        "visit_id",
        "visit_datetime",
        "visit_site AS site_key",
        "card_no",
        "best_score",
        "reason",
    )


def contested_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visits whose card number was assigned to entries with different names."""
    return review.contested_visits(best_match_join(*pruned_logs(spark, data_dir)))


def ambiguous_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matches where a visit with a different card scored almost as high."""
    return review.ambiguous_matches(*pruned_logs(spark, data_dir))


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a weighted, stratified sample of 100 matches per score band for clerical review."""
    sample = review.review_sample(best_match_join(*pruned_logs(spark, data_dir)))
    return sample.select(
        "score_band",
        "draw_number",
        "entry_id",
        "visit_id",
        "score",
        "band_matches",
        "weight",
    )


def candidate_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count candidate pairs per hour to size a run and identify peak load."""
    return quality.candidate_load_profile(*prepared_logs(spark, data_dir))


def threshold_band_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches for each combination of three time bands and six thresholds."""
    return quality.threshold_band_sweep(*pruned_logs(spark, data_dir))


def match_rate_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute match rate and mean score by site and month, with subtotals."""
    return quality.match_rate_rollup(*materialized_logs(spark, data_dir))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly quantiles of the best name scores to detect quality drift relative to the threshold."""
    quantiles = quality.score_quantiles(*prepared_logs(spark, data_dir))
    return quantiles.select("entry_month", "percent_point", "entries", "score")


def estimate_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly match rates from a sample of 2,000 entries, without the cost of a full run."""
    return quality.estimate_match_rate(*prepared_logs(spark, data_dir))


def card_usage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each card's lounge usage over the year."""
    return cards.card_usage_profile(standard_matches(spark, data_dir))


def shared_card_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visits whose name is dissimilar to the card's most frequent name."""
    return cards.shared_card_visits(
        parse_visits(read_for_parsing(spark, data_dir, PASS))
    )


def card_holder_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster card numbers that likely belong to one person, identifying each cluster by its first card."""
    return cards.card_holder_clusters(
        parse_visits(read_for_parsing(spark, data_dir, PASS))
    )


def duplicate_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate entries at the same desk by exact or fuzzy name match."""
    return names.duplicate_entries(
        prepare_entries(read_for_parsing(spark, data_dir, DESK))
    )


def resolve_travellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a traveller id to every row of the five logs, reusing ids from a stored run on the autumn extract."""
    registry = travellers.TravellerRegistry(spark, new_folder(spark, "travellers"))
    logs = {
        name: read_for_parsing(spark, data_dir, name)
        for name in (DESK, KIOSK, *FEEDS.values())
    }

    def update_registry(snapshot: dict[str, DataFrame]) -> DataFrame:
        entry_logs = {name: parse_entries(snapshot[name]) for name in (DESK, KIOSK)}
        return registry.update(
            entry_logs, {name: parse_visits(snapshot[name]) for name in FEEDS.values()}
        )

    update_registry(
        logs
        | {
            name: logs[name].filter(loaded_before(AUTUMN_EXTRACT))
            for name in (DESK, PASS)
        }
    )
    return update_registry(logs)


def approx_similar_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-identical names across the two logs, for use when timestamps are unreliable."""
    return names.similar_names(*parsed_logs(spark, data_dir))


def approx_distinct_travellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct names at each site, per month and per year."""
    return names.distinct_travellers(
        prepare_entries(read_for_parsing(spark, data_dir, DESK))
    )


def approx_frequent_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find placeholders and very common names in each log, which cause false matches and data skew."""
    entries, visits = parsed_logs(spark, data_dir)
    frequent_entry_names = names.frequent_names(entries, "entry_key").select(
        lit("entries").alias("side"), "*"
    )
    return frequent_entry_names.union(
        names.frequent_names(visits, "visit_key").select(lit("visits"), "*")
    )
