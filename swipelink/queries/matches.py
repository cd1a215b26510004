"""Queries for candidate pair generation, scoring and match selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import month

from swipelink.config import DEFAULT_CONFIG
from swipelink.learning.labels import reviewed_pairs
from swipelink.operators import (
    assignment,
    enrich,
    filters,
    matching,
    scoring,
    time_band,
    word_matching,
)
from swipelink.operators.filters import filter_matchable
from swipelink.operators.prepare import prepare_entries, prepare_visits
from swipelink.plans import strategies
from swipelink.queries.tables import (
    DESK,
    FEEDS,
    PASS,
    REVIEWS,
    pruned_logs,
    parsed_logs,
    prepared_logs,
    standard_matches,
    materialized_logs,
    table,
    read_for_parsing,
)
from swipelink.reports.review import best_scores
from swipelink.reports.sites import site_clock_offsets
from swipelink.workspace import materialize_all

MATCH_COLUMNS = ("entry_id", "visit_id", "score", "card_no")


def _candidate_pairs(
    spark: SparkSession, data_dir: str, **join_options: bool
) -> DataFrame:
    entries, visits = pruned_logs(spark, data_dir)
    return time_band.time_band_join(filter_matchable(entries), visits, **join_options)


def _reviewed_name_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = reviewed_pairs(
        *parsed_logs(spark, data_dir), table(spark, data_dir, REVIEWS)
    )
    return pairs.select("entry_id", "visit_id", "entry_key", "visit_key")


def time_band_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate candidate pairs by joining each matchable entry to all same-day visits within 15 minutes."""
    pairs = _candidate_pairs(spark, data_dir, with_gap=True, few_copies=True)
    return pairs.select("entry_id", "visit_id", "entry_day", "gap_micros")


def score_token_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score reviewed name pairs by token sort similarity, which ignores word order."""
    return scoring.score_token_sort(_reviewed_name_pairs(spark, data_dir))


def score_token_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score reviewed name pairs by token set similarity, which tolerates extra and repeated words."""
    return scoring.score_token_set(_reviewed_name_pairs(spark, data_dir))


def score_partial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score reviewed name pairs by how well the shorter name matches a substring of the longer."""
    return scoring.score_partial(_reviewed_name_pairs(spark, data_dir))


def score_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three similarities and the composite score for every candidate pair, with no threshold."""
    scored = scoring.score_composite(_candidate_pairs(spark, data_dir))
    return scored.select(
        "entry_id", "visit_id", "token_set", "token_sort", "partial_score", "score"
    )


def filter_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all candidate pairs whose name score meets the threshold."""
    entries, visits = pruned_logs(spark, data_dir)
    return filters.filter_score(
        matching.find_scored_pairs(filter_matchable(entries), visits)
    ).select(*MATCH_COLUMNS)


def best_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's highest-scoring candidate regardless of the threshold, excluding scores of 0."""
    entries, visits = prepared_logs(spark, data_dir)
    best_candidates = matching.select_best_candidate(
        best_scores(filter_matchable(entries), visits)
    )
    return best_candidates.select("entry_id", "visit_id", "score")


def best_match_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each entry to the visit with the highest name score in its time band, if it meets the threshold."""
    matches = matching.best_match_join(*pruned_logs(spark, data_dir))
    return matches.select(
        "entry_id", "visit_id", "score", "entry_datetime", "visit_datetime", "card_no"
    )


def enrich_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every eligible entry with its matched card number, or null if unmatched."""
    entries, visits = pruned_logs(spark, data_dir)
    enriched = enrich.enrich_entries(entries, matching.best_match_join(entries, visits))
    return enriched.selectExpr(
        "entry_id", "entry_name AS name", "entry_datetime", "card_no"
    )


def match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matches in the audit table schema."""
    return enrich.build_match_audit(
        standard_matches(spark, data_dir, enrich.AUDIT_COLUMNS)
    )


def union_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each half-year separately and union the resulting audits."""
    entries, visits = materialized_logs(spark, data_dir)

    def build_period_audit(first_month: int, last_month: int) -> DataFrame:
        period_entries = entries.filter(
            month("entry_day").between(first_month, last_month)
        )
        period_visits = visits.filter(
            month("visit_day").between(first_month, last_month)
        )
        return enrich.build_match_audit(
            matching.best_match_join(period_entries, period_visits)
        )

    return enrich.union_matches(build_period_audit(1, 6), build_period_audit(7, 12))


def match_within_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each entry only to visits at the site it maps to in the daily crosswalk."""
    matches = strategies.match_within_site(*materialized_logs(spark, data_dir))
    return matches.select("entry_id", "matched_lounge", "visit_id", "score", "card_no")


def match_across_midnight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match with a time band that can cross day and year boundaries."""
    entries = prepare_entries(read_for_parsing(spark, data_dir, DESK)).drop(
        "entry_site"
    )
    prefiltered_visits = filters.prefilter_year(
        read_for_parsing(spark, data_dir, PASS), "time", DEFAULT_CONFIG.year
    )
    visits = prepare_visits(prefiltered_visits, DEFAULT_CONFIG.for_year(None)).drop(
        "visit_site", "visit_name"
    )
    return strategies.match_across_midnight(entries, visits).select(
        *MATCH_COLUMNS, "other_day"
    )


def match_nearest_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each entry to the visit nearest in time among those whose name score meets the threshold."""
    matches = strategies.match_nearest_in_time(*pruned_logs(spark, data_dir))
    return matches.select("entry_id", "visit_id", "gap_micros", "score", "card_no")


def match_unicode_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match on name keys that strip accents and preserve non-Latin scripts."""
    matches = strategies.match_unicode_names(*prepared_logs(spark, data_dir))
    return matches.select("entry_id", "entry_key", "visit_id", "score", "card_no")


def match_in_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run standard matching, then two more passes with wider time bands and stricter name thresholds."""
    return strategies.match_in_passes(*materialize_all(*pruned_logs(spark, data_dir)))


def match_all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match entries against all three visit logs at once."""
    entries = prepare_entries(read_for_parsing(spark, data_dir, DESK)).drop(
        "entry_site"
    )
    feeds = {
        feed: prepare_visits(read_for_parsing(spark, data_dir, name)).drop(
            "visit_site", "visit_name"
        )
        for feed, name in FEEDS.items()
    }
    return strategies.match_all_feeds(entries, feeds).select(
        "entry_id", "feed", "visit_id", "score", "card_no"
    )


def match_clock_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match after correcting each site's clock skew by its measured monthly offset."""
    entries, visits = materialized_logs(spark, data_dir)
    matches = strategies.match_clock_corrected(
        entries, visits, site_clock_offsets(entries, visits)
    )
    return matches.select("entry_id", "visit_id", "shift_micros", "score", "card_no")


def match_rare_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match on shared name tokens, weighted by their rarity in the visit log."""
    matches = word_matching.match_rare_tokens(*pruned_logs(spark, data_dir))
    return matches.select("entry_id", "visit_id", "similarity", "card_no")


def approx_best_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every matchable entry with its match, if any. Blocking skips unrelated names but may miss weak matches."""
    entries, visits = materialize_all(*pruned_logs(spark, data_dir))
    matches = word_matching.approx_best_match(entries, visits)
    return enrich.enrich_entries(filter_matchable(entries), matches).select(
        *MATCH_COLUMNS
    )


def match_one_to_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match greedily by descending score, assigning each visit to at most one entry."""
    return assignment.match_one_to_one(*prepared_logs(spark, data_dir))


def optimal_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-to-one assignment that maximizes the total score."""
    return assignment.optimal_assignment(*prepared_logs(spark, data_dir))


def fill_card_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a card for each unmatched entry from the latest prior high-confidence match for the same name."""
    entries, visits = pruned_logs(spark, data_dir)
    return strategies.fill_card_from_history(
        entries, matching.best_match_join(entries, visits)
    )
