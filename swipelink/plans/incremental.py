"""Incremental updates to stored outputs. No match crosses midnight, so a changed row affects only its own day."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame

from swipelink.config import DEFAULT_CONFIG, LinkConfig
from swipelink.operators.prepare import prepare_entries, prepare_visits
from swipelink.plans.corrections import EntryLog
from swipelink.plans.linkage import link_records
from swipelink.sources.outputs import Outputs
from swipelink.sources.parquet import partition_values


def relink_days(
    raw_entries: DataFrame,
    raw_visits: DataFrame,
    outputs: Outputs,
    days: Collection[date],
    config: LinkConfig = DEFAULT_CONFIG,
) -> None:
    """Fully recompute ``days``, regardless of year, and overwrite them in both outputs. Idempotent."""
    if days:
        result = link_records(raw_entries, raw_visits, config.for_year(None), days)
        # Write the audit first: after a failure, the old daily table still shows which days need updating.
        outputs.update_audit(result.audit, days)
        outputs.write_daily(result.daily, arranged=True)
        outputs.clear_days(result.daily, set(days) - set(result.rows_per_day))
        result.report("relink")


def relink_late_rows(
    raw_entries: DataFrame,
    raw_visits: DataFrame,
    late_entries: DataFrame,
    late_visits: DataFrame,
    outputs: Outputs,
    config: LinkConfig = DEFAULT_CONFIG,
) -> list[date]:
    """Update the outputs for late-arriving rows and return the rewritten days.

    Args:
        raw_entries, raw_visits: The full logs, including the late rows.
        late_entries, late_visits: The rows that arrived since the last run.
    """
    entry_days = prepare_entries(late_entries, config).select("entry_day")
    affected_days = partition_values(
        entry_days.union(prepare_visits(late_visits, config).select("visit_day")),
        "entry_day",
    )
    relink_days(raw_entries, raw_visits, outputs, affected_days, config)
    return affected_days


def relink_corrections(
    entry_log: EntryLog,
    corrections: DataFrame,
    raw_visits: DataFrame,
    outputs: Outputs,
    config: LinkConfig = DEFAULT_CONFIG,
) -> list[date]:
    """Merge corrections into the stored log, propagate them to the outputs, and return the rewritten days.

    Both the currently published day and the corrected day of each affected entry are rewritten.
    """
    entry_log.merge(corrections)
    corrected = entry_log.read().drop("origin")
    entry_days = outputs.read_daily().select("entry_id", "entry_day")
    entry_days = entry_days.union(
        prepare_entries(corrected, config).select("entry_id", "entry_day")
    )
    affected_days = partition_values(
        entry_days.join(corrections.select("entry_id").distinct(), "entry_id"),
        "entry_day",
    )
    relink_days(corrected, raw_visits, outputs, affected_days, config)
    return affected_days
