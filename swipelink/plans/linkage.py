"""The linkage job: enrich each eligible entry with the card number of the best name match in its time band."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, first, struct

from swipelink.config import DEFAULT_CONFIG, LinkConfig
from swipelink.operators.columns import require_column
from swipelink.operators.derive import derive_entry_day, parse_time_column
from swipelink.operators.enrich import AUDIT_COLUMNS, enrich_entries, build_match_audit
from swipelink.operators.filters import (
    is_in_days,
    with_pushdown_barrier,
    equality_predicate,
    prefilter_days,
    prefilter_year,
)
from swipelink.operators.matching import best_match_join
from swipelink.operators.prepare import (
    ENTRY_DATE_COLUMNS,
    VISIT_TIME_COLUMNS,
    prepare_entries,
    prepare_visits,
)
from swipelink.operators.sites import with_matched_lounge
from swipelink.plans.validation import shared_years
from swipelink.sources.outputs import Outputs
from swipelink.sources.parquet import (
    repartition_across_cores,
    file_number,
    scan_parquet,
    count_write_tasks,
)
from swipelink.workspace import materialize, materialize_all, run_concurrently

log = logging.getLogger(__name__)


class LinkageResult(NamedTuple):
    """The result of a linkage run.

    Attributes:
        daily: Every eligible entry with its input columns, parsed times, site match and ``card_no``.
            Already repartitioned by day for writing.
        audit: One row per matched entry.
        rows_per_day, matches_per_day: Per-day row counts of ``daily`` and ``audit``, respectively.
    """

    daily: DataFrame
    audit: DataFrame
    rows_per_day: dict[date, int]
    matches_per_day: dict[date, int]

    def report(self, job_name: str) -> None:
        """Log the row and match counts for each day, then the total match count."""
        for day, row_count in sorted(self.rows_per_day.items()):
            log.info(
                "%s: %s has %d rows and %d matches",
                job_name,
                day,
                row_count,
                self.matches_per_day[day],
            )
        log.info(
            "%s: %d matches on %d days",
            job_name,
            sum(self.matches_per_day.values()),
            len(self.rows_per_day),
        )


def link_records(
    raw_entries: DataFrame,
    raw_visits: DataFrame,
    config: LinkConfig = DEFAULT_CONFIG,
    days: Collection[date] | None = None,
) -> LinkageResult:
    """Link the raw entry and visit logs, optionally restricted to ``days``.

    The few columns needed for matching are parsed and linked once. The remaining entry columns, which may be
    wide, are only read when the daily table is evaluated, and are shuffled once.
    """
    if days:
        raw_entries = prefilter_days(
            raw_entries, require_column(raw_entries, ENTRY_DATE_COLUMNS), days
        )
        raw_visits = prefilter_days(
            raw_visits, require_column(raw_visits, VISIT_TIME_COLUMNS), days
        )
    entries = prepare_entries(repartition_across_cores(raw_entries, "entry_id"), config)
    visits = prepare_visits(repartition_across_cores(raw_visits, "visit_id"), config)
    if days is not None:
        config.rule.band.require_same_day("a run on chosen days")
        entries = entries.filter(is_in_days("entry_day", days))
        visits = visits.filter(is_in_days("visit_day", days))
    entries, visits = materialize_all(entries, visits)

    entries_with_site, matches = _match_sites_and_entries(
        entries, visits, config, ["entry_id", *AUDIT_COLUMNS]
    )
    match_flags = entries.selectExpr("entry_day", "false AS matched").union(
        matches.selectExpr("entry_day", "true")
    )
    daily_counts = (
        match_flags.groupBy("entry_day")
        .agg(count_if(~col("matched")), count_if("matched"))
        .collect()
    )
    rows_per_day = {day: row_count for day, row_count, _ in daily_counts}
    return LinkageResult(
        daily=_build_daily_output(
            raw_entries, entries_with_site, matches, rows_per_day, config
        ),
        audit=build_match_audit(matches),
        rows_per_day=rows_per_day,
        matches_per_day={day: match_count for day, _, match_count in daily_counts},
    )


def link_entries(
    entries: DataFrame, visits: DataFrame, config: LinkConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return every prepared entry with its ``matched_lounge``, plus its visit and ``score`` (null if unmatched)."""
    return enrich_entries(*_match_sites_and_entries(entries, visits, config))


def _match_sites_and_entries(
    entries: DataFrame,
    visits: DataFrame,
    config: LinkConfig,
    match_columns: Sequence[str] | None = None,
) -> list[DataFrame]:
    return run_concurrently(
        entries.sparkSession,
        lambda: with_matched_lounge(entries, visits, config.site_threshold),
        lambda: materialize(
            best_match_join(
                entries.drop("entry_site"), visits, config.rule, columns=match_columns
            )
        ),
    )


def _build_daily_output(
    raw_entries: DataFrame,
    entries_with_site: DataFrame,
    matches: DataFrame,
    rows_per_day: dict[date, int],
    config: LinkConfig,
) -> DataFrame:
    """Union raw rows, site matches and cards, shuffle them once to their write tasks, and merge them by entry id."""
    derived_columns = {
        "entry_date_str": col("entry_day").cast("string"),
        "entry_datets": col("entry_day").cast("timestamp_ntz"),
        "entry_date_only": col("entry_day"),
        "lounge_clean": col("link.entry_site"),
        "matched_lounge": col("link.matched_lounge"),
        "entry_datetime": col("link.entry_datetime"),
        "card_no": col("card_no"),
        "entry_day": col("entry_day"),
    }
    date_column = require_column(raw_entries, ENTRY_DATE_COLUMNS)
    entries = prefilter_year(raw_entries, date_column, config.year).drop(
        *derived_columns
    )
    if (is_eligible := equality_predicate(entries, config.eligibility)) is not None:
        entries = entries.filter(is_eligible)
    packed = entries.select("entry_id", date_column, struct("*").alias("row"))
    packed_with_day = with_pushdown_barrier(
        derive_entry_day(packed, date_column, config.time_zone), "entry_day"
    )
    link_struct = struct("entry_site", "matched_lounge", "entry_datetime").alias("link")
    unioned = packed_with_day.filter(is_in_days("entry_day", rows_per_day)).select(
        "entry_day", "entry_id", "row"
    )
    for enrichment in (
        entries_with_site.select("entry_day", "entry_id", link_struct),
        matches.select("entry_day", "entry_id", "card_no"),
    ):
        unioned = unioned.unionByName(enrichment, allowMissingColumns=True)

    bucketed = unioned.withColumn(
        "file", file_number("entry_day", "entry_id", rows_per_day)
    )
    repartitioned = bucketed.repartition(
        count_write_tasks(entries.sparkSession, rows_per_day), "entry_day", "file"
    )
    entry_window = Window.partitionBy("entry_day", "file", "entry_id")
    merged = repartitioned.withColumns(
        {
            name: first(name, ignorenulls=True).over(entry_window)
            for name in ("link", "card_no")
        }
    )
    daily = merged.dropna(subset=["row", "link"]).select(
        "row.*", *(expr.alias(name) for name, expr in derived_columns.items())
    )
    return daily.withColumn(
        date_column,
        parse_time_column(daily, date_column, config.time_zone, use_offset=False),
    )


def publish(
    raw_entries: DataFrame,
    raw_visits: DataFrame,
    output_folder: str,
    config: LinkConfig = DEFAULT_CONFIG,
    job_name: str = "link_records",
) -> Outputs:
    """Link two raw logs and write the daily and audit tables.

    Nothing is written if a required column is missing or the logs share no year. A rerun overwrites the same days
    in both outputs, so every remaining card stays traceable to the audit. If ``config.year`` is None, all shared
    years are linked in one pass.
    """
    result = link_records(raw_entries, raw_visits, config)
    daily, years = result.daily, [config.year]
    if config.year is None:
        years = shared_years(raw_entries, raw_visits, config)
        daily = daily.filter(F.year("entry_day").isin(years))
        result = result._replace(
            rows_per_day={
                day: n for day, n in result.rows_per_day.items() if day.year in years
            }
        )
    elif not any(
        result.matches_per_day.values()
    ):  # Any match implies a shared year, which saves another scan
        overlapping_years = shared_years(raw_entries, raw_visits, config)
        log.warning(
            "%s: nothing matched in %d; the logs share the years %s",
            job_name,
            config.year,
            overlapping_years,
        )

    outputs = Outputs(raw_entries.sparkSession, output_folder)
    run_concurrently(
        outputs.spark,
        lambda: outputs.write_daily(daily, arranged=True),
        lambda: outputs.write_audit(result.audit, years, result.rows_per_day),
    )
    result.report(job_name)
    return outputs


def read_logs(
    spark: SparkSession, entries_path: str, visits_path: str
) -> tuple[DataFrame, DataFrame]:
    """Read the entry and visit logs, assigning row ids in file order if a log has no id column."""
    return scan_parquet(spark, entries_path, row_id="entry_id"), scan_parquet(
        spark, visits_path, row_id="visit_id"
    )


def run_linkage(
    spark: SparkSession,
    job_name: str,
    entries_path: str,
    visits_path: str,
    output_folder: str,
    year: int | None,
    config: LinkConfig = DEFAULT_CONFIG,
) -> Outputs:
    """Job entry point: run :func:`publish` on two Parquet paths for ``year``, or all shared years if None."""
    return publish(
        *read_logs(spark, entries_path, visits_path),
        output_folder,
        config.for_year(year),
        job_name,
    )


def run_summary(daily: DataFrame, audit: DataFrame) -> DataFrame:
    """Count rows and matches per day, and matches per year. Matches come from the audit, as some have no card."""
    row_counts = daily.groupBy("entry_day").agg(
        count("*").alias("rows_written"),
        count("card_no").alias("rows_with_card"),
        count_if(col("matched_lounge") != "").alias("rows_with_site"),
    )
    match_counts = audit.groupBy(col("entry_day").cast("date").alias("entry_day")).agg(
        count("*").alias("matches")
    )
    yearly_total = (
        F.sum("matches")
        .over(Window.partitionBy(F.year("entry_day")))
        .alias("total_matches")
    )
    daily_counts = row_counts.join(match_counts, "entry_day", "left").fillna(
        0, "matches"
    )
    return daily_counts.select(
        "entry_day",
        "rows_written",
        "matches",
        "rows_with_card",
        "rows_with_site",
        yearly_total,
    )
