"""Strict parsing and arithmetic for wall-clock timestamps.

All timestamps are ``timestamp_ntz``. Spark's ``date_trunc``, ``date_format`` and ``timestampdiff`` convert these
through the session time zone, which shifts values that fall in a daylight saving gap, so this module uses
interval arithmetic instead. Invalid input returns null regardless of ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    convert_timezone,
    expr,
    floor,
    left,
    length,
    lit,
    substring,
    substring_index,
    trim,
    when,
    year,
)

# Accepted string formats. Calendar validity is checked by the cast.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_MINUTES_SECONDS_PATTERN = r":[0-5]\d(?::[0-5]\d(?:\.\d{1,6})?)?"
_OFFSET_PATTERN = r"Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00)"
_TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN}(?:[ T](?:[01]\d|2[0-3]){_MINUTES_SECONDS_PATTERN}(?:{_OFFSET_PATTERN})?)?\z"
_TIME_24H_PATTERN = rf"\A(?:[01]?\d|2[0-3]){_MINUTES_SECONDS_PATTERN}\z"
_TIME_12H_PATTERN = rf"\A(?:0?[1-9]|1[0-2]){_MINUTES_SECONDS_PATTERN} [AaPp][Mm]\z"

# Inclusive bounds of years 1 to 9999, in epoch milliseconds.
_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def timestamp_literal(text: str) -> Column:
    """Build a ``timestamp_ntz`` literal."""
    return expr(f"TIMESTAMP_NTZ '{text}'")


def seconds(count: Column | int) -> Column:
    """Return an interval of ``count`` seconds."""
    return expr("INTERVAL '1' SECOND") * count


def micros_interval(count: Column | int) -> Column:
    """Return an interval of ``count`` microseconds."""
    return expr("INTERVAL '0.000001' SECOND") * count


def extract_date_string(value: Column) -> Column:
    """Return the date part (first ten characters) of a datetime value."""
    return substring(value.cast("string"), 1, 10)


def parse_day(value: Column) -> Column:
    """Parse a leading ``yyyy-MM-dd`` date, ignoring any trailing text."""
    text = extract_date_string(value)
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def at_time_of_day(day: Column, time_of_day: Column) -> Column:
    """Combine ``day`` with a time such as ``21:05``, ``9:05:00.25`` or ``09:05 pm``.

    An invalid time returns null instead of defaulting to midnight.
    """
    text = trim(time_of_day)
    parsed_ts = concat(
        day.cast("string"), lit(" "), substring_index(text, " ", 1)
    ).try_cast("timestamp_ntz")
    half_day_offset = text.rlike("[Pp]").cast("int") - text.startswith("12").cast("int")
    return when(text.rlike(_TIME_24H_PATTERN), parsed_ts).when(
        text.rlike(_TIME_12H_PATTERN),
        parsed_ts + seconds(half_day_offset * (12 * 3600)),
    )


def parse_time(value: Column, time_zone: str | None = "UTC") -> Column:
    """Parse ``yyyy-MM-dd`` with an optional time, which may end in ``Z`` or a ``+HH:mm`` offset.

    Values with an offset are converted to ``time_zone``; with ``time_zone=None`` the offset is
    ignored. Values without an offset are not converted.
    """
    text = trim(value)
    zulu_ts = substring_index(text, "Z", 1).try_cast("timestamp_ntz")
    offset_ts = left(text, length(text) - 6).try_cast("timestamp_ntz")
    offset_sign = substring(text, -6, 1)
    if time_zone:
        zulu_ts = _from_utc(zulu_ts, time_zone)
        offset_ts = null_if_out_of_range(
            convert_timezone(substring(text, -6, 6), lit(time_zone), offset_ts)
        )
    return (
        when(~text.rlike(_TIMESTAMP_PATTERN), None)
        .when(text.endswith("Z"), zulu_ts)
        .when(offset_sign.isin("+", "-") & (length(text) > 10), offset_ts)
        .otherwise(text.try_cast("timestamp_ntz"))
    )


def from_epoch_millis(millis: Column, time_zone: str = "UTC") -> Column:
    """Convert epoch milliseconds to local time in ``time_zone``, or null outside years 1 to 9999."""
    return when(
        millis.between(*_MILLIS_RANGE),
        from_epoch_micros(millis.cast("long") * 1000, time_zone),
    )


def from_epoch_micros(micros: Column, time_zone: str = "UTC") -> Column:
    """Convert epoch microseconds to local time in ``time_zone``."""
    return _from_utc(
        timestamp_literal("1970-01-01") + micros_interval(micros), time_zone
    )


def _from_utc(ts: Column, time_zone: str) -> Column:
    return (
        ts
        if time_zone == "UTC"
        else null_if_out_of_range(convert_timezone(lit("UTC"), lit(time_zone), ts))
    )


def null_if_out_of_range(ts: Column) -> Column:
    """Return ``ts``, or null if it falls outside years 1 to 9999."""
    return when(year(ts).between(1, 9999), ts)


def start_of_day(ts: Column) -> Column:
    """Truncate a date or timestamp to midnight."""
    return ts.cast("date").cast("timestamp_ntz")


def time_bucket_index(ts: Column, width: int) -> Column:
    """Return the index of the ``width``-second bucket containing ``ts``."""
    return floor((ts - timestamp_literal("0000-01-01")).cast("long") / width)


def time_bucket_start(ts: Column, width: int) -> Column:
    """Round ``ts`` down to a multiple of ``width`` seconds, such as the hour or quarter hour."""
    return timestamp_literal("0000-01-01") + seconds(
        time_bucket_index(ts, width) * width
    )


def micros_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in microseconds, for two timestamps or two intervals from the same origin."""
    return call_function("div", end - start, micros_interval(1))


def format_month(day: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return substring(day.cast("string"), 1, 7)
