"""Projections that add parsed timestamps and comparison keys to a log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, unix_micros
from pyspark.sql.types import DateType, IntegralType, TimestampNTZType, TimestampType

from swipelink.functions import times
from swipelink.functions.text import person_key, site_key
from swipelink.operators.columns import column_or_null, require_column

# The only column in which an integer is known to mean epoch milliseconds.
EPOCH_MILLIS_COLUMN = "time"


def to_local_time(df: DataFrame, column: str, time_zone: str = "UTC") -> Column:
    """Convert a timezone-aware timestamp to local time in ``time_zone``; return other types unchanged."""
    if isinstance(df.schema[column].dataType, TimestampType):
        return times.from_epoch_micros(unix_micros(column), time_zone)
    return col(column)


def parse_time_column(
    df: DataFrame, column: str, time_zone: str = "UTC", use_offset: bool = True
) -> Column:
    """Parse a date, timestamp or string column as local time. Invalid values become null."""
    if isinstance(
        df.schema[column].dataType, (DateType, TimestampType, TimestampNTZType)
    ):
        return times.null_if_out_of_range(
            to_local_time(df, column, time_zone).cast("timestamp_ntz")
        )
    return times.parse_time(
        col(column).cast("string"), time_zone if use_offset else None
    )


def derive_entry_day(
    df: DataFrame, column: str = "entry_date", time_zone: str = "UTC"
) -> DataFrame:
    """Add ``entry_day`` from the column's leading date, ignoring any trailing time or zone."""
    return df.withColumn(
        "entry_day", times.parse_day(to_local_time(df, column, time_zone))
    )


def combine_date_time(
    df: DataFrame,
    date_column: str = "entry_date",
    time_column: str | None = None,
    time_zone: str = "UTC",
) -> DataFrame:
    """Add ``entry_datetime`` from ``entry_day`` and ``time_column`` if given, else from the full ``date_column``."""
    if time_column is None:
        return df.withColumn(
            "entry_datetime",
            parse_time_column(df, date_column, time_zone, use_offset=False),
        )
    return df.withColumn(
        "entry_datetime",
        times.at_time_of_day(col("entry_day"), col(time_column).cast("string")),
    )


def derive_time_from_epoch_millis(
    df: DataFrame, column: str = EPOCH_MILLIS_COLUMN, time_zone: str = "UTC"
) -> DataFrame:
    """Add ``visit_datetime`` from a column of epoch milliseconds. Other units are not inferred."""
    return df.withColumn(
        "visit_datetime", times.from_epoch_millis(col(column), time_zone)
    )


def resolve_event_time(
    df: DataFrame, candidates: Sequence[str], time_zone: str = "UTC"
) -> DataFrame:
    """Add ``visit_datetime`` from the first existing column in ``candidates``.

    The column is chosen once for the whole DataFrame: null values do not fall back to another column.
    """
    column = require_column(df, candidates)
    if is_epoch_millis_column(df, column):
        return derive_time_from_epoch_millis(df, column, time_zone)
    return df.withColumn("visit_datetime", parse_time_column(df, column, time_zone))


def is_epoch_millis_column(df: DataFrame, column: str) -> bool:
    """Return whether the column's name and type identify it as epoch milliseconds."""
    return column.lower() == EPOCH_MILLIS_COLUMN and isinstance(
        df.schema[column].dataType, IntegralType
    )


def normalize_sites(
    df: DataFrame, candidates: Sequence[str], into: str = "site_key"
) -> DataFrame:
    """Add a site key from the first existing column in ``candidates``, or '' if none exists."""
    return df.withColumn(into, site_key(column_or_null(df, candidates)))


def normalize_person_names(
    df: DataFrame, column: str = "name", into: str = "person_key"
) -> DataFrame:
    """Add a person key from a name column, or '' if the column is missing."""
    return df.withColumn(into, person_key(column_or_null(df, [column])))
