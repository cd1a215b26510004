"""Batch jobs that write tables. Incremental jobs replay the logs' load history using ``loaded_at``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from swipelink.config import DEFAULT_CONFIG
from swipelink.functions import times
from swipelink.operators import enrich
from swipelink.operators.filters import is_in_days
from swipelink.operators.matching import best_match_join
from swipelink.operators.prepare import prepare_entries, prepare_visits
from swipelink.plans import incremental, linkage, reconciliation
from swipelink.plans.corrections import EntryLog
from swipelink.plans.resumable import ResumableRun
from swipelink.plans.strategies import match_changes
from swipelink.plans.validation import shared_years
from swipelink.queries.tables import (
    AUTUMN_EXTRACT,
    CORRECTIONS,
    DESK,
    KIOSK,
    PASS,
    READER,
    SHEET,
    WINTER_EXTRACT,
    loaded_before,
    prepared_logs,
    raw_logs,
    standard_matches,
    table,
    table_path,
)
from swipelink.sources.outputs import Outputs
from swipelink.workspace import materialize, new_folder

YEAR = DEFAULT_CONFIG.year
# Inclusive start date of the rerun.
SECOND_HALF_YEAR = "2025-07-01"
# Columns that the linkage adds to each entry.
LINK_COLUMNS = (
    "entry_date_only",
    "entry_datetime",
    "lounge_clean",
    "matched_lounge",
    "card_no",
)


def _run_linkage_job(
    spark: SparkSession,
    data_dir: str,
    job_name: str,
    entries: str,
    visits: str,
    year: int | None = YEAR,
) -> Outputs:
    paths = table_path(data_dir, entries), table_path(data_dir, visits)
    return linkage.run_linkage(
        spark, job_name, *paths, new_folder(spark, job_name), year
    )


def link_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full linkage job on the desk and pass logs and return the daily table."""
    return (
        _run_linkage_job(spark, data_dir, "link_records", DESK, PASS)
        .read_daily()
        .drop("entry_day")
    )


def link_epoch_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full linkage job against the card reader log, which has epoch timestamps and integer card numbers."""
    return (
        _run_linkage_job(spark, data_dir, "link_epoch_visits", DESK, READER)
        .read_daily()
        .select("entry_id", *LINK_COLUMNS)
    )


def link_kiosk_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full linkage job on the kiosk log, which has a single datetime string and cannot be filtered by card."""
    daily = _run_linkage_job(
        spark, data_dir, "link_kiosk_entries", KIOSK, PASS
    ).read_daily()
    return daily.select("entry_id", "name", "type", *LINK_COLUMNS)


def link_sheet_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full linkage job against the sign-in sheets, which have no site or card, and return the audit table."""
    return _run_linkage_job(
        spark, data_dir, "link_sheet_visits", DESK, SHEET
    ).read_audit(YEAR)


def backfill_common_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill every year present in both logs, writing one audit per year."""
    return (
        _run_linkage_job(spark, data_dir, "backfill", DESK, PASS, year=None)
        .read_daily()
        .select("entry_id", *LINK_COLUMNS)
    )


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and matches in a run's output tables, per day and for the whole year."""
    outputs = _run_linkage_job(spark, data_dir, "run_summary", DESK, PASS)
    return linkage.run_summary(outputs.read_daily(), outputs.read_audit(YEAR))


def write_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write only the daily table and return each entry with its date partition."""
    outputs = Outputs(spark, new_folder(spark, "write_daily"))
    outputs.write_daily(
        linkage.link_records(*raw_logs(spark, data_dir)).daily, arranged=True
    )
    return outputs.read_daily().select(
        "entry_day", "entry_id", "matched_lounge", "card_no"
    )


def write_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an audit for each year present in both logs, without writing the daily table."""
    outputs = Outputs(spark, new_folder(spark, "write_audit"))
    matches = best_match_join(
        *prepared_logs(spark, data_dir, DEFAULT_CONFIG.for_year(None)),
        columns=enrich.AUDIT_COLUMNS,
    )
    outputs.write_audit(
        materialize(enrich.build_match_audit(matches)),
        shared_years(*raw_logs(spark, data_dir)),
    )
    return outputs.read_audit()


def write_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write only the configured year's audit table and return it."""
    outputs = Outputs(spark, new_folder(spark, "write_match_audit"))
    outputs.write_audit(
        materialize(
            enrich.build_match_audit(
                standard_matches(spark, data_dir, enrich.AUDIT_COLUMNS)
            )
        ),
        [YEAR],
    )
    return outputs.read_audit(YEAR)


def enrich_from_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich entries with card numbers from a stored audit table, joining on name and timestamp."""
    entries = prepare_entries(table(spark, data_dir, DESK))
    enriched = enrich.enrich_from_audit(entries, write_match_audit(spark, data_dir))
    return enriched.selectExpr(
        "entry_id", "entry_name AS name", "entry_datetime", "in_audit", "card_no"
    )


def rerun_replaces_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run on the autumn extract, then overwrite the second half-year's partitions using the complete logs."""
    entries, visits = raw_logs(spark, data_dir)
    output_dir = new_folder(spark, "rerun")
    in_extract = loaded_before(AUTUMN_EXTRACT)
    linkage.publish(entries.filter(in_extract), visits.filter(in_extract), output_dir)
    second_half_entries = entries.filter(
        times.parse_day(col("entry_date")) >= SECOND_HALF_YEAR
    )
    return (
        linkage.publish(second_half_entries, visits, output_dir)
        .read_daily()
        .select("entry_id", *LINK_COLUMNS)
    )


def resume_stopped_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process half of the pending days, then resume in a new run to finish the rest."""
    logs = raw_logs(spark, data_dir)
    output_dir = new_folder(spark, "resume")
    initial_run = ResumableRun(*logs, output_dir)
    days = initial_run.pending_days()
    initial_run.link_days(days[: len(days) // 2])
    return (
        ResumableRun(*logs, output_dir)
        .finish()
        .read_daily()
        .select("entry_id", *LINK_COLUMNS)
    )


def relink_late_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run on the winter extract, then process late-arriving rows; ``rewritten`` flags the affected days."""
    logs = raw_logs(spark, data_dir)
    in_extract = loaded_before(WINTER_EXTRACT)
    outputs = linkage.publish(
        *(df.filter(in_extract) for df in logs), new_folder(spark, "relink_late_days")
    )
    rewritten_days = incremental.relink_late_rows(
        *logs, *(df.filter(~in_extract) for df in logs), outputs
    )
    return outputs.read_daily().select(
        "entry_id",
        *LINK_COLUMNS,
        is_in_days("entry_day", rewritten_days).alias("rewritten"),
    )


def reconcile_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inconsistent days after a rerun that updated the audit but left the winter extract's daily table stale."""
    logs = raw_logs(spark, data_dir)
    outputs = Outputs(spark, new_folder(spark, "reconcile_outputs"))
    stale_result = linkage.link_records(
        *(df.filter(loaded_before(WINTER_EXTRACT)) for df in logs)
    )
    outputs.write_daily(stale_result.daily, arranged=True)
    outputs.write_audit(
        materialize(
            enrich.build_match_audit(
                standard_matches(spark, data_dir, enrich.AUDIT_COLUMNS)
            )
        ),
        [YEAR],
    )
    return reconciliation.reconcile_outputs(
        prepare_entries(logs[0]), outputs.read_daily(), outputs.read_audit(YEAR)
    )


def late_row_match_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entries in the autumn extract whose match changed because of late-arriving visits."""
    raw_entries, raw_visits = raw_logs(spark, data_dir)
    in_extract = loaded_before(AUTUMN_EXTRACT)
    entries = prepare_entries(raw_entries.filter(in_extract)).drop("entry_site")
    visits = prepare_visits(raw_visits, carry=["loaded_at"]).drop(
        "visit_site", "visit_name"
    )
    return match_changes(entries, visits, is_late=~in_extract)


def merge_entry_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a copy of the desk log, merge the corrections into it, and return it."""
    entry_log = EntryLog(spark, new_folder(spark, "entry_log"))
    entry_log.store(table(spark, data_dir, DESK))
    entry_log.merge(table(spark, data_dir, CORRECTIONS))
    return entry_log.read().select(
        "entry_id",
        "entry_date",
        "entry_time",
        "name",
        "lounge",
        "card",
        "type",
        "flight",
        "origin",
    )


def relink_corrected_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the linkage job, then propagate desk log corrections to its outputs."""
    entries, visits = raw_logs(spark, data_dir)
    outputs = linkage.publish(
        entries, visits, new_folder(spark, "relink_corrected_entries")
    )
    entry_log = EntryLog(spark, f"{outputs.folder}/entry_log")
    entry_log.store(entries)
    incremental.relink_corrections(
        entry_log, table(spark, data_dir, CORRECTIONS), visits, outputs
    )
    return outputs.read_daily().select("entry_id", *LINK_COLUMNS)
