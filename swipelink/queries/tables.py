"""Names and readers for the standard tables in a data directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from swipelink.config import DEFAULT_CONFIG, LinkConfig
from swipelink.functions import times
from swipelink.operators.matching import best_match_join
from swipelink.operators.prepare import (
    parse_entries,
    parse_visits,
    prepare_entries,
    prepare_visits,
)
from swipelink.sources.parquet import repartition_across_cores, scan_parquet
from swipelink.workspace import materialize_all

DESK, KIOSK = "lounge_entries", "kiosk_entries"
PASS = "pass_visits"
READER = "reader_visits"
SHEET = "sheet_visits"
CORRECTIONS = "entry_corrections"
REVIEWS = "pair_reviews"
# Visit tables by feed name, most trusted first.
FEEDS = {"pass": PASS, "reader": READER, "sheet": SHEET}
# Cutoff dates of the extracts used by earlier runs.
AUTUMN_EXTRACT = "2025-10-01"
WINTER_EXTRACT = "2025-12-01"

Logs = tuple[DataFrame, DataFrame]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table from Parquet."""
    return scan_parquet(spark, table_path(data_dir, name))


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a log, repartitioning it if its file layout would leave cores idle."""
    return repartition_across_cores(
        table(spark, data_dir, name),
        "entry_id" if name in (DESK, KIOSK) else "visit_id",
    )


def loaded_before(cutoff: str) -> Column:
    """Return a predicate selecting the raw rows loaded before the extract ``cutoff``."""
    return col("loaded_at") < times.timestamp_literal(cutoff)


def raw_logs(spark: SparkSession, data_dir: str) -> Logs:
    """Read the raw desk and pass logs."""
    return table(spark, data_dir, DESK), table(spark, data_dir, PASS)


def parsed_logs(spark: SparkSession, data_dir: str) -> Logs:
    """Parse both logs into the standard schema, without filtering."""
    return parse_entries(read_for_parsing(spark, data_dir, DESK)), parse_visits(
        read_for_parsing(spark, data_dir, PASS)
    )


def prepared_logs(
    spark: SparkSession, data_dir: str, config: LinkConfig = DEFAULT_CONFIG
) -> Logs:
    """Return the eligible entries and the visits for the configured year."""
    entries = read_for_parsing(spark, data_dir, DESK)
    visits = read_for_parsing(spark, data_dir, PASS)
    return prepare_entries(entries, config), prepare_visits(visits, config)


def materialized_logs(spark: SparkSession, data_dir: str) -> Logs:
    """Materialize :func:`prepared_logs` so that queries with multiple scans parse the logs only once."""
    entries, visits = materialize_all(*prepared_logs(spark, data_dir))
    return entries, visits


def pruned_logs(spark: SparkSession, data_dir: str) -> Logs:
    """Return :func:`prepared_logs` without the site and raw visit name columns, to keep rows narrow during matching."""
    entries, visits = prepared_logs(spark, data_dir)
    return entries.drop("entry_site"), visits.drop("visit_site", "visit_name")


def standard_matches(
    spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the year's matches under the default rule. ``columns`` defaults to all columns from both sides."""
    return best_match_join(*prepared_logs(spark, data_dir), columns=columns)
