"""Row filters and predicates for record linkage."""

from __future__ import annotations

import calendar
import logging
import operator
from collections.abc import Callable, Collection, Mapping
from datetime import MAXYEAR, MINYEAR, date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit
from pyspark.sql.types import DateType, StringType, TimestampNTZType, TimestampType

from swipelink.config import DEFAULT_RULE
from swipelink.functions.text import is_null_or_empty
from swipelink.operators.columns import find_column
from swipelink.operators.derive import is_epoch_millis_column

log = logging.getLogger(__name__)

_MARGIN_DAYS = 2


def with_pushdown_barrier(df: DataFrame, column: str) -> DataFrame:
    """Block predicate pushdown on ``column`` without changing the rows.

    Catalyst pushes down a filter on a derived column by inlining the column's expression into every
    comparison, which repeats an expensive parse several times per row. It cannot push past a generator.
    """
    return df.withColumn(column, explode(array(column)))


def filter_year(df: DataFrame, column: str, year: int | None) -> DataFrame:
    """Keep rows whose parsed date or timestamp is in ``year``. If ``year`` is None, only drop nulls."""
    df = with_pushdown_barrier(df, column)
    return df.filter(
        col(column).isNotNull() if year is None else F.year(column) == year
    )


def prefilter_days(df: DataFrame, column: str, days: Collection[date]) -> DataFrame:
    """Apply a coarse filter for ``days`` to a *stored* time column so Parquet can skip row groups.

    Keeps a two-day margin around each day to allow for offsets and time zones, and any string with a leading space.
    """
    date_ranges: list[list[date]] = []
    for day in sorted(days):
        if date_ranges and (day - date_ranges[-1][1]).days <= 2 * _MARGIN_DAYS + 1:
            date_ranges[-1][1] = day
        else:
            date_ranges.append([day, day])
    return _prefilter_date_ranges(df, column, date_ranges)


def prefilter_year(df: DataFrame, column: str, year: int | None) -> DataFrame:
    """Like :func:`prefilter_days`, but for a whole year. No-op if ``year`` is None."""
    return (
        df
        if year is None
        else _prefilter_date_ranges(
            df, column, [[date(year, 1, 1), date(year, 12, 31)]]
        )
    )


def _prefilter_date_ranges(
    df: DataFrame, column: str, date_ranges: list[list[date]]
) -> DataFrame:
    if date_ranges[0][0].year == MINYEAR or date_ranges[-1][1].year == MAXYEAR:
        return df
    value = col(column)
    data_type = df.schema[column].dataType
    padded_ranges = [
        (start - timedelta(_MARGIN_DAYS), end + timedelta(_MARGIN_DAYS + 1))
        for start, end in date_ranges
    ]

    def range_predicate(to_stored_value: Callable[[date], object]) -> Column:
        return reduce(
            operator.or_,
            (value.between(*map(to_stored_value, bounds)) for bounds in padded_ranges),
        )

    if is_epoch_millis_column(df, column):
        return df.filter(
            range_predicate(lambda day: calendar.timegm(day.timetuple()) * 1000)
        )
    if isinstance(data_type, StringType):
        return df.filter(range_predicate(date.isoformat) | value.startswith(" "))
    if isinstance(data_type, (DateType, TimestampType, TimestampNTZType)):
        return df.filter(
            range_predicate(lambda day: lit(day.isoformat()).cast(data_type))
        )
    return df


def is_in_days(column: str, days: Collection[date]) -> Column:
    """Build a predicate that checks whether a date column is in ``days``."""
    literals = ", ".join(f"DATE '{day}'" for day in days)
    return expr(f"{column} IN ({literals})" if days else "false")


def equality_predicate(
    df: DataFrame, expected_values: Mapping[str, str]
) -> Column | None:
    """Build a predicate requiring each column to equal its expected value. Return None if a column is missing."""
    predicate = lit(True)
    for name, value in expected_values.items():
        column = find_column(df, [name])
        if column is None:
            return None
        predicate &= col(column) == value
    return predicate


def eligibility_predicate(
    df: DataFrame, expected_values: Mapping[str, str], log_name: str = "the entry log"
) -> Column:
    """Like :func:`equality_predicate`, but log a warning and accept all rows if a column is missing."""
    predicate = equality_predicate(df, expected_values)
    if predicate is None:
        log.warning(
            "%s lacks %s, so those filters are skipped",
            log_name,
            " or ".join(expected_values),
        )
        return lit(True)
    return predicate


def filter_eligible(df: DataFrame, expected_values: Mapping[str, str]) -> DataFrame:
    """Keep rows that satisfy :func:`eligibility_predicate`. Case and whitespace are significant; nulls never match."""
    return df.filter(eligibility_predicate(df, expected_values))


def is_matchable() -> Column:
    """Build a predicate for prepared entries with a timestamp and a non-empty name. It never evaluates to null."""
    return col("entry_datetime").isNotNull() & ~is_null_or_empty(col("entry_name"))


def filter_matchable(entries: DataFrame) -> DataFrame:
    """Keep the prepared entries that can be matched."""
    return with_pushdown_barrier(entries, "entry_datetime").filter(is_matchable())


def filter_score(
    pairs: DataFrame, threshold: float = DEFAULT_RULE.threshold
) -> DataFrame:
    """Keep the pairs whose unrounded ``score`` meets the threshold.

    Pairs with a score of 0 or an empty ``visit_key`` give no evidence of a match and are rejected at any threshold.
    """
    return pairs.filter(
        (col("score") >= threshold) & (col("score") > 0) & (col("visit_key") != "")
    )
