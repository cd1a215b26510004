"""Streaming jobs, each run on a replay of the stored logs until all rows are processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swipelink.queries.tables import DESK, PASS, READER, table
from swipelink.streaming.activity import CardSessions, SiteTraffic
from swipelink.streaming.feeds import run_available_now, replay
from swipelink.streaming.ingest import VisitDeduplicator, VisitIngest
from swipelink.streaming.linking import (
    EntryLinker,
    BestMatchTracker,
    OverdueEntryMonitor,
)
from swipelink.workspace import new_folder


def _replay_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return replay(table(spark, data_dir, name), new_folder(spark, f"landing_{name}"))


def stream_ingest_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the pass log stream into a table partitioned by day, quarantining unparseable rows."""
    job = VisitIngest(
        _replay_table(spark, data_dir, PASS), new_folder(spark, "visit_ingest")
    )
    run_available_now(*job.writers())
    return job.read()


def stream_drop_resent_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate resent visits in the card reader stream."""
    job = VisitDeduplicator(
        _replay_table(spark, data_dir, READER), new_folder(spark, "resend_filter")
    )
    run_available_now(job.writer())
    return job.read().selectExpr(
        "visit_id",
        "visit_datetime",
        "name",
        "lounge_code",
        "priority_pass_number AS card_no",
    )


def stream_link_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link the desk entry stream against the static visit log."""
    job = EntryLinker(
        _replay_table(spark, data_dir, DESK),
        table(spark, data_dir, PASS),
        new_folder(spark, "entry_linker"),
    )
    run_available_now(job.writer())
    return job.read()


def stream_link_both_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each entry's current best match while streaming both logs."""
    job = BestMatchTracker(
        _replay_table(spark, data_dir, DESK),
        _replay_table(spark, data_dir, PASS),
        new_folder(spark, "match_keeper"),
    )
    run_available_now(job.writer())
    return job.read().select("entry_id", "visit_id", "score", "card_no")


def stream_overdue_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on each entry for which no matching visit arrived within a day."""
    job = OverdueEntryMonitor(
        _replay_table(spark, data_dir, DESK),
        _replay_table(spark, data_dir, PASS),
        new_folder(spark, "overdue"),
    )
    run_available_now(job.writer())
    job.raise_alerts()
    return job.read()


def stream_site_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streaming desk entries per site in 15-minute windows."""
    job = SiteTraffic(
        _replay_table(spark, data_dir, DESK), new_folder(spark, "site_traffic")
    )
    run_available_now(job.writer())
    return job.read()


def stream_card_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each card's swipes from the pass log stream."""
    job = CardSessions(
        _replay_table(spark, data_dir, PASS), new_folder(spark, "card_sessions")
    )
    run_available_now(job.writer())
    return job.read()
