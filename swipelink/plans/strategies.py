"""Alternative matching strategies for known weaknesses of the standard rule. All take prepared entries and visits."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    datediff,
    desc,
    explode,
    isnull,
    last,
    lit,
    struct,
    when,
    zeroifnull,
)

from swipelink.config import (
    HIGH_CONFIDENCE_SCORE,
    DEFAULT_CONFIG,
    DEFAULT_RULE,
    Band,
    LinkConfig,
    MatchRule,
)
from swipelink.functions import times
from swipelink.functions.text import is_usable_card, unicode_person_key
from swipelink.operators.filters import filter_matchable, filter_score
from swipelink.operators.joins import broadcast_if_small, lookup_join
from swipelink.operators.matching import (
    best_match_join,
    limit_duplicate_visits,
    find_candidate_names,
)
from swipelink.operators.prepare import union_feeds, with_visit_day
from swipelink.operators.ranking import top_n_per_group
from swipelink.operators.sites import with_matched_lounge
from swipelink.operators.time_band import gap_micros, join_nearest_in_band, abs_time_gap
from swipelink.workspace import materialize, materialize_all

WIDE_BAND = Band(minutes=90)
# Covers the whole day when centered on noon.
WHOLE_DAY = Band(minutes=12 * 60)


def match_within_site(
    entries: DataFrame, visits: DataFrame, config: LinkConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Match only within the site given by the day's crosswalk, to exclude same-name visits at other lounges."""
    entries_with_site = with_matched_lounge(entries, visits, config.site_threshold)
    entries_with_site = materialize(
        entries_with_site.filter(col("matched_lounge") != "").drop("entry_site")
    )
    visits_with_site = visits.withColumnRenamed("visit_site", "matched_lounge")
    return best_match_join(
        entries_with_site, visits_with_site, config.rule, by=["matched_lounge"]
    )


def match_across_midnight(
    entries: DataFrame, visits: DataFrame, rule: MatchRule = DEFAULT_RULE
) -> DataFrame:
    """Match with a time band that can cross midnight; ``other_day`` flags the cross-day matches.

    To also match across a year boundary, pass visits from all years.
    """
    matches = best_match_join(
        entries, visits, rule.with_band(replace(rule.band, same_day=False))
    )
    return matches.withColumn("other_day", col("visit_day") != col("entry_day"))


def match_nearest_in_time(
    entries: DataFrame, visits: DataFrame, rule: MatchRule = DEFAULT_RULE
) -> DataFrame:
    """Match the nearest visit in time that meets the name threshold, breaking ties by score. Adds ``gap_micros``."""
    entries, deduped_visits = materialize_all(
        filter_matchable(entries), limit_duplicate_visits(visits)
    )
    candidate_names = filter_score(
        find_candidate_names(entries, deduped_visits, rule), rule.threshold
    )
    nearest_by_name = join_nearest_in_band(
        candidate_names, deduped_visits, rule.band, by=["visit_key"]
    )
    nearest = top_n_per_group(
        nearest_by_name, ["entry_id"], [abs_time_gap(), desc("score"), "visit_id"]
    )
    return nearest.withColumn("gap_micros", gap_micros())


def match_unicode_names(
    entries: DataFrame, visits: DataFrame, rule: MatchRule = DEFAULT_RULE
) -> DataFrame:
    """Match on keys that fold accents and preserve non-Latin scripts, which the standard key strips."""
    return best_match_join(
        entries.withColumn("entry_key", unicode_person_key(col("entry_name"))),
        visits.withColumn("visit_key", unicode_person_key(col("visit_name"))),
        rule,
    )


def match_all_feeds(
    entries: DataFrame, feeds: Mapping[str, DataFrame], rule: MatchRule = DEFAULT_RULE
) -> DataFrame:
    """Match against the union of several named visit logs. Score ties go to the ``feed`` listed first."""
    visits = union_feeds(feeds).withColumn(
        "feed_rank", array_position(lit(list(feeds)), col("feed"))
    )
    return best_match_join(
        entries, visits, rule, tie_break=["feed_rank", "visit_id"]
    ).drop("feed_rank")


def match_in_passes(
    entries: DataFrame, visits: DataFrame, rule: MatchRule = DEFAULT_RULE
) -> DataFrame:
    """Apply the standard rule, then two passes over unmatched rows with wider bands and a stricter name threshold.

    ``pass_number`` 2 searches 90 minutes each way. Pass 3 searches the whole day for entries that have no time.
    """

    def run_pass(
        pass_number: int,
        pass_entries: DataFrame,
        pass_visits: DataFrame,
        pass_rule: MatchRule,
    ) -> DataFrame:
        matches = best_match_join(pass_entries, pass_visits, pass_rule)
        return matches.select(
            "entry_id",
            lit(pass_number).alias("pass_number"),
            "visit_id",
            "score",
            "card_no",
        )

    def exclude_matched(df: DataFrame, matches: DataFrame, id_column: str) -> DataFrame:
        return materialize(
            df.join(matches.select(id_column).distinct(), id_column, "left_anti")
        )

    strict_rule = rule.with_threshold(max(rule.threshold, HIGH_CONFIDENCE_SCORE))
    first_pass = materialize(run_pass(1, entries, visits, rule))
    entries = exclude_matched(entries, first_pass, "entry_id")
    visits = exclude_matched(visits, first_pass, "visit_id")
    second_pass = materialize(
        run_pass(2, entries, visits, strict_rule.with_band(WIDE_BAND))
    )
    noon = times.start_of_day(col("entry_day")) + times.seconds(WHOLE_DAY.seconds)
    untimed_entries = entries.filter(isnull("entry_datetime")).withColumn(
        "entry_datetime", noon
    )
    third_pass = run_pass(
        3,
        untimed_entries,
        exclude_matched(visits, second_pass, "visit_id"),
        strict_rule.with_band(WHOLE_DAY),
    )
    return first_pass.union(second_pass).union(third_pass)


def match_clock_corrected(
    entries: DataFrame,
    visits: DataFrame,
    offsets: DataFrame,
    rule: MatchRule = DEFAULT_RULE,
    min_pairs: int = 3,
) -> DataFrame:
    """Match after subtracting each site's measured clock offset, ``shift_micros``, from its visit times.

    Args:
        offsets: The output of :func:`~swipelink.reports.sites.site_clock_offsets`.
        min_pairs: Minimum number of pairs an offset must be measured on to be applied.
    """
    site_offsets = offsets.filter(col("pairs") >= min_pairs).selectExpr(
        "site_key AS visit_site", "visit_month", "median_gap_micros AS shift_micros"
    )
    visits_with_month = visits.withColumn(
        "visit_month", times.format_month(col("visit_day"))
    )
    visits_with_offset = visits_with_month.join(
        broadcast_if_small(site_offsets), ["visit_site", "visit_month"], "left"
    ).drop("visit_month")
    visits_with_offset = visits_with_offset.withColumn(
        "shift_micros", zeroifnull("shift_micros")
    )
    corrected = visits_with_offset.withColumn(
        "visit_datetime",
        col("visit_datetime") - times.micros_interval(col("shift_micros")),
    )
    return best_match_join(entries, materialize(with_visit_day(corrected)), rule)


def fill_card_from_history(entries: DataFrame, matches: DataFrame) -> DataFrame:
    """Suggest a card for each unmatched entry from the same name's latest high-confidence match on an earlier day.

    Both sides are first deduplicated by name and day, which keeps window partitions small even for common names.
    """
    join_keys = ["entry_key", "entry_day"]
    matches = materialize(
        matches.select("entry_id", *join_keys, "entry_datetime", "score", "card_no")
    )
    unmatched = materialize(
        entries.select("entry_id", *join_keys).join(matches, "entry_id", "left_anti")
    )
    confident_matches = matches.filter(
        (col("score") >= HIGH_CONFIDENCE_SCORE) & is_usable_card(col("card_no"))
    )
    sources = top_n_per_group(
        confident_matches, join_keys, [desc("entry_datetime"), "entry_id"]
    )
    sources = sources.select(
        *join_keys, struct("entry_id", "card_no", "entry_day").alias("source")
    )

    history = sources.join(unmatched.select(join_keys).distinct(), join_keys, "full")
    prior_days_window = (
        Window.partitionBy("entry_key")
        .orderBy("entry_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    history = history.withColumn(
        "source", last("source", ignorenulls=True).over(prior_days_window)
    )
    return lookup_join(unmatched, history, join_keys).select(
        "entry_id",
        col("source.entry_id").alias("source_entry_id"),
        "source.card_no",
        datediff("entry_day", "source.entry_day").alias("days_since"),
    )


def match_changes(
    entries: DataFrame,
    visits: DataFrame,
    is_late: Column,
    rule: MatchRule = DEFAULT_RULE,
) -> DataFrame:
    """Return the entries that 'gained' a match, or whose match 'moved', due to visits that satisfy ``is_late``.

    One search finds each entry's best on-time and best late visit; the match changes if the late one ranks higher.
    """
    replicated_entries = entries.withColumn("late", explode(lit([False, True])))
    candidates = best_match_join(
        replicated_entries, visits.withColumn("late", is_late), rule, by=["late"]
    )
    sort_key = struct((-col("score")).alias("rank"), "visit_id", "card_no", "late")
    best_matches = candidates.groupBy("entry_id").agg(
        F.min(when(~col("late"), sort_key)).alias("old"), F.min(sort_key).alias("new")
    )
    return best_matches.filter("new.late").select(
        "entry_id",
        when(isnull("old"), "gained").otherwise("moved").alias("change_kind"),
        *(
            col(f"{side}.{name}").alias(f"{side}_{name}")
            for side in ("old", "new")
            for name in ("visit_id", "card_no")
        ),
        (~col("old.card_no").eqNullSafe(col("new.card_no"))).alias("card_changed"),
    )
