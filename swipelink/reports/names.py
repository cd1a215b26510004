"""Reports on person names: duplicates, placeholders, near-duplicates and distinct counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    count,
    explode,
    lit,
)

from swipelink.config import HIGH_CONFIDENCE_SCORE, DEFAULT_RULE, MatchRule
from swipelink.operators.filters import with_pushdown_barrier, filter_matchable
from swipelink.operators.matching import ENTRY_MATCH_COLUMNS, find_candidate_names
from swipelink.operators.prepare import swap_side_prefixes
from swipelink.operators.ranking import top_n_per_group
from swipelink.operators.text_join import approx_similar_texts
from swipelink.operators.time_band import (
    count_lower_in_band,
    join_top_candidates_in_band,
)
from swipelink.reports.quality import ALL, entry_month
from swipelink.workspace import materialize

DUPLICATE_RULE = DEFAULT_RULE.with_threshold(HIGH_CONFIDENCE_SCORE)


def duplicate_entries(
    entries: DataFrame, rule: MatchRule = DUPLICATE_RULE
) -> DataFrame:
    """Find entries that duplicate one with a lower id: same site, within the time band, and a near-identical name.

    Returns the lowest matching id as ``duplicate_of``, its ``score``, and the number of lower-id matches as
    ``originals``. Only distinct names are compared; their entries are then looked up and counted, which avoids
    generating O(n^2) pairs for n duplicates.
    """
    left = materialize(
        filter_matchable(entries).select(
            "entry_id", col("entry_site").alias("site"), *ENTRY_MATCH_COLUMNS
        )
    )
    left = left.filter(col("entry_key") != "")
    right = swap_side_prefixes(left)
    join_keys = ["site", "visit_key"]
    candidate_names = materialize(find_candidate_names(left, right, rule, by=["site"]))
    lowest_id_pairs = join_top_candidates_in_band(
        candidate_names, right, ["visit_id"], rule.band, join_keys
    ).filter("visit_id < entry_id")
    counts = count_lower_in_band(candidate_names, right, rule.band, join_keys)
    duplicates = top_n_per_group(lowest_id_pairs, ["entry_id"], ["visit_id"]).join(
        counts.hint("merge"), "entry_id"
    )
    return duplicates.selectExpr(
        "entry_id", "visit_id AS duplicate_of", "score", "lower AS originals"
    )


def similar_names(
    entries: DataFrame, visits: DataFrame, threshold: float = HIGH_CONFIDENCE_SCORE
) -> DataFrame:
    """Pair similar but unequal person keys across two parsed logs, ignoring timestamps. May miss a few pairs."""
    pairs = approx_similar_texts(
        entries.select("entry_key"), visits.select("visit_key"), threshold
    )
    return pairs.withColumnRenamed("score", "token_sort")


def distinct_travellers(entries: DataFrame, relative_error: float = 0.02) -> DataFrame:
    """Estimate distinct name counts with HyperLogLog per site and month, per site, and overall."""
    named_entries = with_pushdown_barrier(entries, "entry_key").filter(
        col("entry_key") != ""
    )
    site_month_names = named_entries.select(
        col("entry_site").alias("site_key"), entry_month(), "entry_key"
    )
    totals = site_month_names.rollup("site_key", "entry_month").agg(
        count("*").alias("entries"),
        approx_count_distinct("entry_key", relative_error).alias("travellers"),
    )
    return totals.fillna(ALL, ["site_key", "entry_month"])


def frequent_names(df: DataFrame, column: str, min_support: float = 0.001) -> DataFrame:
    """Return non-empty keys in at least ``min_support`` of the rows, with ``estimated_rows`` and total ``side_rows``.

    A Misra-Gries summary yields at most ``2 / min_support`` candidate keys with no false negatives. A second scan
    counts only those candidates, so the counts are exact and the long tail of names is never shuffled.
    """
    keys = df.select(col(column).alias("person_key"))
    summary = keys.freqItems(["person_key"], support=min_support / 2).toDF("keys")
    candidate_keys = summary.select(explode("keys").alias("person_key"))
    counts = (
        with_pushdown_barrier(keys, "person_key")
        .join(broadcast(candidate_keys), "person_key")
        .groupBy("person_key")
    )
    counts = counts.agg(
        count("*").alias("estimated_rows"),
        lit(df.count()).cast("long").alias("side_rows"),
    )
    return counts.filter(
        (col("person_key") != "")
        & (col("estimated_rows") / col("side_rows") >= min_support)
    )
