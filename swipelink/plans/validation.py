"""Pre-run input validation and quarantine of invalid rows."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    struct,
    when,
    year,
)

from swipelink.config import DEFAULT_CONFIG, LinkConfig
from swipelink.functions.text import is_null_or_empty, is_usable_card
from swipelink.operators import prepare
from swipelink.operators.columns import find_column, column_or_null, require_column
from swipelink.operators.coverage import common_years
from swipelink.operators.filters import (
    with_pushdown_barrier,
    eligibility_predicate,
    equality_predicate,
)
from swipelink.sources.parquet import partition_values


class NoCommonYearError(ValueError):
    """Raised when the two logs have no year in common, which usually indicates a wrong input."""


def shared_years(
    raw_entries: DataFrame, raw_visits: DataFrame, config: LinkConfig = DEFAULT_CONFIG
) -> list[int]:
    """Return the years present in both logs. Fails if there are none or a required column is missing."""
    entries = prepare.parse_entries(raw_entries, config.time_zone)
    years = partition_values(
        common_years(entries, prepare.parse_visits(raw_visits, config.time_zone)),
        "log_year",
    )
    if not years:
        raise NoCommonYearError(
            "the entry log and the visit log have no year in common"
        )
    return years


def validate_inputs(
    entry_logs: Mapping[str, DataFrame],
    visit_logs: Mapping[str, DataFrame],
    config: LinkConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Return one profile row per named log, with its resolved columns and row counts by date validity.

    Fails on a missing date, time or visit name column, and warns if an entry log cannot be filtered for eligibility.
    """

    def profile_log(
        name: str,
        raw_df: DataFrame,
        days: DataFrame,
        time_columns: tuple,
        site_columns: tuple,
    ) -> DataFrame:
        return days.toDF("day").agg(
            lit(name).alias("table_name"),
            lit(require_column(raw_df, time_columns)).alias("time_column"),
            lit(find_column(raw_df, site_columns)).cast("string").alias("site_column"),
            lit(equality_predicate(raw_df, config.eligibility) is not None).alias(
                "filters_apply"
            ),
            lit(find_column(raw_df, prepare.VISIT_CARD_COLUMNS) is not None).alias(
                "has_card_number"
            ),
            count("*").alias("row_count"),
            count_if(isnull("day")).alias("undated_rows"),
            (
                count_if(year("day") == config.year) if config.year else count("day")
            ).alias("year_rows"),
        )

    profiles = []
    for name, raw_df in entry_logs.items():
        eligibility_predicate(raw_df, config.eligibility, log_name=name)
        days = prepare.parse_entries(raw_df, config.time_zone).select("entry_day")
        profiles.append(
            profile_log(
                name,
                raw_df,
                days,
                prepare.ENTRY_DATE_COLUMNS,
                prepare.ENTRY_SITE_COLUMNS,
            )
        )
    for name, raw_df in visit_logs.items():
        days = prepare.parse_visits(raw_df, config.time_zone).select("visit_day")
        profiles.append(
            profile_log(
                name,
                raw_df,
                days,
                prepare.VISIT_TIME_COLUMNS,
                prepare.VISIT_SITE_COLUMNS,
            )
        )
    return reduce(DataFrame.union, profiles)


def find_invalid_entries(raw_entries: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Return entries that cannot be linked, with all raw columns, the ``reason`` and the invalid ``raw_value``."""
    checks = {
        "bad_date": (isnull("entry_day"), prepare.ENTRY_DATE_COLUMNS),
        "bad_time": (
            isnull("entry_datetime"),
            prepare.ENTRY_TIME_COLUMNS + prepare.ENTRY_DATE_COLUMNS,
        ),
        "no_name": (is_null_or_empty(col("entry_name")), prepare.NAME),
        "no_letters": (col("entry_key") == "", prepare.NAME),
    }
    return _find_invalid_rows(
        prepare.parse_entries(
            raw_entries.withColumn("_row", struct("*")), time_zone, ["_row"]
        ),
        checks,
    )


def find_invalid_visits(raw_visits: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Return visits that cannot supply a card, with all raw columns, the ``reason`` and the invalid ``raw_value``."""
    checks = {
        "bad_time": (isnull("visit_datetime"), prepare.VISIT_TIME_COLUMNS),
        "no_name": (is_null_or_empty(col("visit_name")), prepare.NAME),
        "no_letters": (col("visit_key") == "", prepare.NAME),
        "no_card": (~is_usable_card(col("card_no")), prepare.VISIT_CARD_COLUMNS),
    }
    return _find_invalid_rows(
        prepare.parse_visits(
            raw_visits.withColumn("_row", struct("*")), time_zone, ["_row"]
        ),
        checks,
    )


def _find_invalid_rows(
    parsed: DataFrame, checks: Mapping[str, tuple[Column, tuple[str, ...]]]
) -> DataFrame:
    first_failure = coalesce(
        *(when(is_invalid, reason) for reason, (is_invalid, _) in checks.items())
    )
    invalid_rows = with_pushdown_barrier(
        parsed.select("_row.*", first_failure.alias("reason")), "reason"
    ).dropna(subset="reason")
    raw_values = (
        when(
            col("reason") == reason,
            column_or_null(invalid_rows, columns).cast("string"),
        )
        for reason, (_, columns) in checks.items()
    )
    return invalid_rows.withColumn("raw_value", coalesce(*raw_values))


def quarantine(
    raw_entries: DataFrame, raw_visits: DataFrame, folder: str, time_zone: str = "UTC"
) -> DataFrame:
    """Write both logs' invalid rows to ``entries`` and ``visits`` in a new folder, and return a manifest of them."""
    manifests = []
    for side, id_column, invalid_rows in (
        ("entries", "entry_id", find_invalid_entries(raw_entries, time_zone)),
        ("visits", "visit_id", find_invalid_visits(raw_visits, time_zone)),
    ):
        invalid_rows.write.parquet(f"{folder}/{side}")
        quarantined = invalid_rows.sparkSession.read.schema(
            invalid_rows.schema
        ).parquet(f"{folder}/{side}")
        manifests.append(
            quarantined.select(
                lit(side).alias("side"),
                col(id_column).alias("row_id"),
                "reason",
                "raw_value",
            )
        )
    return reduce(DataFrame.union, manifests)
