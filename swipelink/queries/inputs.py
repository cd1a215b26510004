"""Queries that read, parse, filter and profile the input logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from swipelink.config import DEFAULT_CONFIG, ELIGIBLE_ENTRY_VALUES, LinkConfig
from swipelink.functions import times
from swipelink.operators import coverage, derive, filters, prepare, time_band
from swipelink.plans import validation
from swipelink.queries.tables import (
    DESK,
    FEEDS,
    KIOSK,
    PASS,
    READER,
    SHEET,
    parsed_logs,
    prepared_logs,
    raw_logs,
    table,
)
from swipelink.workspace import new_folder


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw desk log using the schema stored in its Parquet files."""
    return table(spark, data_dir, DESK)


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the pass log's required columns and standardize its site column name."""
    return prepare.conform_visit_columns(table(spark, data_dir, PASS))


def derive_entry_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's date as a string, a midnight timestamp and a date; the last two are null if it is invalid."""
    return derive.derive_entry_day(table(spark, data_dir, DESK)).select(
        "entry_id",
        times.extract_date_string(col("entry_date")).alias("entry_date_str"),
        times.start_of_day(col("entry_day")).alias("entry_datets"),
        col("entry_day").alias("entry_date_only"),
    )


def combine_date_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's date and time strings with the combined timestamp."""
    entries = derive.combine_date_time(
        derive.derive_entry_day(table(spark, data_dir, DESK)), time_column="entry_time"
    )
    return entries.select("entry_id", "entry_date", "entry_time", "entry_datetime")


def epoch_millis_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the card reader log's epoch milliseconds to timestamps."""
    return derive.derive_time_from_epoch_millis(table(spark, data_dir, READER)).select(
        "visit_id", "time", "visit_datetime"
    )


def resolve_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the event timestamp and date for all three visit logs from whichever time column each provides."""
    feeds = {
        feed: prepare.parse_visits(table(spark, data_dir, name))
        for feed, name in FEEDS.items()
    }
    return prepare.union_feeds(feeds).select(
        "feed", "visit_id", "visit_datetime", "visit_day"
    )


def normalize_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's raw site name and normalized site key."""
    return derive.normalize_sites(
        table(spark, data_dir, DESK), prepare.ENTRY_SITE_COLUMNS
    ).select("entry_id", "lounge", "site_key")


def normalize_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw name in either log with its normalized person key and row count per log."""
    entries, visits = raw_logs(spark, data_dir)
    names = (
        entries.selectExpr("name", "true AS is_entry")
        .union(visits.selectExpr("name", "false"))
        .dropna()
    )
    counts = names.groupBy("name").agg(
        count_if("is_entry").alias("entry_rows"),
        count_if(~col("is_entry")).alias("visit_rows"),
    )
    return derive.normalize_person_names(counts).select(
        "name", "person_key", "entry_rows", "visit_rows"
    )


def filter_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row ids and dates of both logs for the configured year, regardless of eligibility."""
    entries, visits = prepared_logs(spark, data_dir, LinkConfig(eligibility={}))
    entry_rows = entries.selectExpr(
        "'entries' AS side", "entry_id AS row_id", "entry_day AS log_day"
    )
    return entry_rows.union(visits.selectExpr("'visits'", "visit_id", "visit_day"))


def filter_eligible(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the desk log to the pass programme's main passengers, across all years."""
    return filters.filter_eligible(table(spark, data_dir, DESK), ELIGIBLE_ENTRY_VALUES)


def filter_matchable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year's eligible entries that have both a timestamp and a name."""
    entries = filters.filter_matchable(
        prepare.prepare_entries(table(spark, data_dir, DESK))
    )
    return entries.selectExpr("entry_id", "entry_datetime", "entry_name AS name")


def prepare_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year's eligible entries with their parsed date and timestamp and a ``matchable`` flag."""
    entries = prepare.prepare_entries(table(spark, data_dir, DESK)).withColumn(
        "matchable", filters.is_matchable()
    )
    return entries.selectExpr(
        "entry_id", "entry_day", "entry_datetime", "entry_name AS name", "matchable"
    )


def prepare_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year's visits with their parsed timestamp and raw name, site and card number."""
    visits = prepare.prepare_visits(table(spark, data_dir, PASS), carry=["lounge_code"])
    return visits.selectExpr(
        "visit_id",
        "visit_day",
        "visit_datetime",
        "visit_name AS name",
        "lounge_code",
        "card_no",
    )


def conform_visit_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all years of the three visit logs under a common schema, deduplicating resent rows."""
    feeds = {
        feed: prepare.parse_visits(table(spark, data_dir, name))
        for feed, name in FEEDS.items()
    }
    feeds["reader"] = feeds[
        "reader"
    ].distinct()  # The other feeds already have unique ids
    return prepare.union_feeds(feeds).selectExpr(
        "feed",
        "visit_id",
        "visit_datetime",
        "visit_name AS name",
        "visit_site AS site_key",
        "card_no",
    )


def block_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply date blocking, keeping only visits on days that have an eligible entry."""
    return time_band.block_by_day(*prepared_logs(spark, data_dir)).select(
        "visit_id", "visit_day", "visit_datetime"
    )


def distinct_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct years in each log, before filtering."""
    entries, visits = parsed_logs(spark, data_dir)
    entry_years = coverage.distinct_years(entries, "entry_day").selectExpr(
        "'entries' AS side", "log_year"
    )
    return entry_years.union(
        coverage.distinct_years(visits, "visit_datetime").selectExpr(
            "'visits'", "log_year"
        )
    )


def common_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the years present in both logs."""
    return coverage.common_years(*parsed_logs(spark, data_dir))


def year_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each log's rows per year and flag the years present in both."""
    return coverage.year_coverage(*parsed_logs(spark, data_dir))


def source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each log's rows in the configured year, regardless of eligibility."""
    return coverage.count_source_rows(
        *prepared_logs(spark, data_dir, LinkConfig(eligibility={}))
    )


def distinct_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct dates of the year's eligible entries."""
    return coverage.distinct_days(prepare.prepare_entries(table(spark, data_dir, DESK)))


def list_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct dates of the year's eligible entries in ascending order."""
    return coverage.list_days(prepare.prepare_entries(table(spark, data_dir, DESK)))


def processing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days a run will write, each with a sequence number and its entry and visit counts."""
    return coverage.processing_days(*prepared_logs(spark, data_dir))


def validate_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the resolved columns and the row counts with and without a valid date for each of the five logs."""
    entry_logs = {name: table(spark, data_dir, name) for name in (DESK, KIOSK)}
    visit_logs = {name: table(spark, data_dir, name) for name in (PASS, READER, SHEET)}
    return validation.validate_inputs(entry_logs, visit_logs, DEFAULT_CONFIG)


def quarantine_unusable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows that can never yield a card number and return each with its rejection reason."""
    return validation.quarantine(
        *raw_logs(spark, data_dir), new_folder(spark, "quarantine")
    )
