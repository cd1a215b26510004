"""Reconciliation of the stored outputs against each other and the entry log, without rerunning the match."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, greatest, lit, when

DISCREPANCY_COLUMNS = ("missing_entries", "untraced_cards", "unapplied_matches")


def reconcile_outputs(
    entries: DataFrame, daily: DataFrame, audit: DataFrame
) -> DataFrame:
    """Return row counts, :data:`DISCREPANCY_COLUMNS` and an ``in_step`` flag for each day present in any input.

    An entry is missing if its id is absent from that day's daily rows. Daily and audit rows are compared by null-safe
    equality on raw name, time and card. A card is untraced if its row has no equal audit row, and a match is unapplied
    if it has no equal daily row. Pass the days where ``in_step`` is false to ``relink_days``.

    Rows are counted by key instead of joined, so duplicate keys do not cause a join fan-out.

    Args:
        entries: The prepared entries from the entry log.
    """

    def count_by_key(expected: DataFrame, stored: DataFrame) -> DataFrame:
        unioned = expected.withColumn("is_stored", lit(False)).union(
            stored.withColumn("is_stored", lit(True))
        )
        count_exprs = count_if(~col("is_stored")).alias("expected"), count_if(
            "is_stored"
        ).alias("stored")
        return unioned.groupBy(expected.columns).agg(*count_exprs)

    def sum_if(column: str, condition: str = "true") -> Column:
        return F.sum(when(expr(condition), col(column)))

    id_counts = count_by_key(
        entries.select("entry_day", "entry_id"), daily.select("entry_day", "entry_id")
    )
    audit_key_counts = count_by_key(
        audit.select(
            col("entry_day").cast("date"), "entry_name", "entry_datetime", "card_no"
        ),
        daily.select("entry_day", "name", "entry_datetime", "card_no"),
    )
    entry_stats = id_counts.groupBy("entry_day").agg(
        sum_if("expected").alias("eligible_entries"),
        sum_if("stored").alias("daily_rows"),
        sum_if("expected", "stored = 0").alias("missing_entries"),
    )
    audit_stats = audit_key_counts.groupBy("entry_day").agg(
        sum_if("expected").alias("audit_rows"),
        sum_if("stored", "expected = 0 AND card_no IS NOT NULL").alias(
            "untraced_cards"
        ),
        sum_if("expected", "stored = 0").alias("unapplied_matches"),
    )
    summary = entry_stats.join(audit_stats, "entry_day", "full").fillna(0)
    is_consistent = greatest(*DISCREPANCY_COLUMNS) == 0
    return summary.select(
        "entry_day",
        "eligible_entries",
        "daily_rows",
        "audit_rows",
        *DISCREPANCY_COLUMNS,
        is_consistent.alias("in_step"),
    )
