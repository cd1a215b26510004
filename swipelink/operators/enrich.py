"""Enrich entries with their matches and build the match audit."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_number, lit

from swipelink.operators.joins import lookup_join

# Match columns required by :func:`build_match_audit`.
AUDIT_COLUMNS = (
    "entry_name",
    "visit_name",
    "score",
    "entry_datetime",
    "visit_datetime",
    "card_no",
    "entry_day",
)


def enrich_entries(entries: DataFrame, matches: DataFrame) -> DataFrame:
    """Left join the match columns onto the entries, preserving duplicates. Unmatched entries get nulls."""
    match_columns = [name for name in matches.columns if name not in entries.columns]
    return lookup_join(
        entries, matches.select("entry_id", *match_columns), ["entry_id"], "left"
    )


def build_match_audit(matches: DataFrame) -> DataFrame:
    """Build the audit trail for copied card numbers: both raw names, both timestamps and the score to one decimal."""
    return matches.select(
        "entry_name",
        "visit_name",
        # Only format_number rounds the exact binary value; the rounding functions use its shortest decimal form.
        format_number("score", 1).cast("double").alias("match_score"),
        "entry_datetime",
        "visit_datetime",
        "card_no",
        col("entry_day").cast("string").alias("entry_day"),
    )


def union_matches(*audits: DataFrame) -> DataFrame:
    """Union the audits of separate runs. Duplicates are preserved because each row represents an entry."""
    return reduce(DataFrame.unionByName, audits)


def enrich_from_audit(entries: DataFrame, audit: DataFrame) -> DataFrame:
    """Add ``in_audit`` and ``card_no`` to the entries by joining the audit on raw name and timestamp.

    The audit has no IDs and contains a row for each duplicate entry, so it is first deduplicated on the join
    keys. Otherwise, each of n identical entries would fan out to n rows.
    """
    join_keys = ["entry_name", "entry_datetime"]
    cards = audit.groupBy(join_keys).agg(
        lit(True).alias("in_audit"), F.min("card_no").alias("card_no")
    )
    return lookup_join(entries, cards, join_keys, "left").fillna(False, "in_audit")
