"""Log coverage by year and day, and row counts. Result sizes are bounded by the number of calendar days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, count_if, least, lit, row_number, year

from swipelink.operators.filters import with_pushdown_barrier, is_matchable


def distinct_years(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct non-null years of a parsed date or timestamp column as ``log_year``."""
    return (
        with_pushdown_barrier(df.select(year(column).alias("log_year")), "log_year")
        .dropna()
        .distinct()
    )


def year_coverage(entries: DataFrame, visits: DataFrame) -> DataFrame:
    """Count the rows per year in each parsed log and flag the years present in both."""
    years = entries.select(
        year("entry_day").alias("log_year"), lit(True).alias("is_entry")
    )
    years = years.union(visits.select(year("visit_datetime"), lit(False)))
    counts = (
        with_pushdown_barrier(years, "log_year")
        .dropna()
        .groupBy("log_year")
        .agg(
            count_if("is_entry").alias("entry_rows"),
            count_if(~col("is_entry")).alias("visit_rows"),
        )
    )
    return counts.withColumn("is_common", least("entry_rows", "visit_rows") > 0)


def common_years(entries: DataFrame, visits: DataFrame) -> DataFrame:
    """Return the years present in both parsed logs."""
    return distinct_years(entries, "entry_day").intersect(
        distinct_years(visits, "visit_datetime")
    )


def count_source_rows(entries: DataFrame, visits: DataFrame) -> DataFrame:
    """Return the exact ``row_count`` of each ``side``."""
    entry_count, visit_count = (
        df.agg(lit(side).alias("side"), count("*").alias("row_count"))
        for side, df in (("entries", entries), ("visits", visits))
    )
    return entry_count.union(visit_count)


def distinct_days(entries: DataFrame) -> DataFrame:
    """Return the distinct days of the prepared entries."""
    return entries.select("entry_day").distinct()


def list_days(entries: DataFrame, limit: int | None = None) -> DataFrame:
    """Return the distinct entry days in ascending order, optionally only the earliest ``limit``."""
    days = distinct_days(entries).orderBy("entry_day")
    return days if limit is None else days.limit(limit)


def processing_days(entries: DataFrame, visits: DataFrame) -> DataFrame:
    """Return the days a run will write, numbered within each year, with their entry and visit counts."""
    entry_counts = entries.groupBy("entry_day").agg(
        count("*").alias("eligible_entries"),
        count_if(is_matchable()).alias("matchable_entries"),
    )
    visit_counts = visits.groupBy(col("visit_day").alias("entry_day")).agg(
        count("*").alias("visits")
    )
    day_number = row_number().over(
        Window.partitionBy(year("entry_day")).orderBy("entry_day")
    )
    days = entry_counts.join(visit_counts, "entry_day", "left").fillna(0, "visits")
    return days.select(
        "entry_day",
        day_number.alias("day_number"),
        "eligible_entries",
        "matchable_entries",
        "visits",
    )
