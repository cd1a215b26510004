"""Normalize raw logs of any supported schema into the two standard tables used by all other operators.

Prepared entries: ``entry_id, entry_day, entry_datetime, entry_name, entry_key, entry_site``.
Prepared visits: ``visit_id, visit_day, visit_datetime, visit_name, visit_key, visit_site, card_no``.

``*_name`` is the raw name, ``*_key`` its person key and ``*_site`` the site key. The two tables share no
column names, so a pair is simply a row with the columns of both.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from swipelink.config import DEFAULT_CONFIG, LinkConfig
from swipelink.operators import derive
from swipelink.operators.columns import (
    conform_columns,
    find_column,
    column_or_null,
    require_column,
)
from swipelink.operators.filters import filter_eligible, filter_year, prefilter_year

# Candidate source columns for each field, in order of preference.
ENTRY_DATE_COLUMNS = ("entry_date",)
ENTRY_TIME_COLUMNS = ("entry_time",)
ENTRY_SITE_COLUMNS = ("lounge",)
VISIT_TIME_COLUMNS = ("time", "visit_datetime", "visit_time", "timestamp")
VISIT_SITE_COLUMNS = ("lounge_code", "airport_code", "name")
VISIT_CARD_COLUMNS = ("priority_pass_number",)
NAME = ("name",)


def conform_visit_columns(raw_df: DataFrame) -> DataFrame:
    """Validate a visit log's required columns and rename its site column, if any, to ``lounge_code``."""
    aliases = {"visit_id": (), "name": (), "lounge_code": ("airport_code",)}
    return conform_columns(
        raw_df, aliases, required=(VISIT_TIME_COLUMNS, NAME, ("visit_id",))
    )


def parse_entries(
    raw_df: DataFrame, time_zone: str = "UTC", carry: Sequence[str] = ()
) -> DataFrame:
    """Parse every row of an entry log into the standard schema. Unparseable values become null."""
    df = conform_columns(
        raw_df,
        {"entry_id": (), "entry_date": ()},
        required=(ENTRY_DATE_COLUMNS, ("entry_id",)),
    )
    df = derive.derive_entry_day(df, "entry_date", time_zone)
    df = derive.combine_date_time(
        df, "entry_date", find_column(raw_df, ENTRY_TIME_COLUMNS), time_zone
    )
    df = derive.normalize_sites(df, ENTRY_SITE_COLUMNS, into="entry_site")
    df = derive.normalize_person_names(df, into="entry_key")
    name = column_or_null(raw_df, NAME).cast("string").alias("entry_name")
    return df.select(
        "entry_id",
        "entry_day",
        "entry_datetime",
        name,
        "entry_key",
        "entry_site",
        *carry,
    )


def parse_visits(
    raw_df: DataFrame, time_zone: str = "UTC", carry: Sequence[str] = ()
) -> DataFrame:
    """Parse every row of a visit log into the standard schema. ``card_no`` keeps its type, or is a null string if absent."""
    df = derive.resolve_event_time(
        conform_visit_columns(raw_df), VISIT_TIME_COLUMNS, time_zone
    )
    df = derive.normalize_sites(df, VISIT_SITE_COLUMNS, into="visit_site")
    df = derive.normalize_person_names(df, into="visit_key")
    return df.select(
        "visit_id",
        col("visit_datetime").cast("date").alias("visit_day"),
        "visit_datetime",
        col("name").cast("string").alias("visit_name"),
        "visit_key",
        "visit_site",
        column_or_null(raw_df, VISIT_CARD_COLUMNS).alias("card_no"),
        *carry,
    )


def prepare_entries(
    raw_df: DataFrame, config: LinkConfig = DEFAULT_CONFIG, carry: Sequence[str] = ()
) -> DataFrame:
    """Return the eligible entries for the configured year.

    Entries with an invalid date are dropped; those with an invalid time or a missing name are kept.

    Args:
        carry: Raw columns to pass through in addition to the standard ones.
    """
    eligible = filter_eligible(
        prefilter_year(raw_df, require_column(raw_df, ENTRY_DATE_COLUMNS), config.year),
        config.eligibility,
    )
    return filter_year(
        parse_entries(eligible, config.time_zone, carry), "entry_day", config.year
    )


def prepare_visits(
    raw_df: DataFrame, config: LinkConfig = DEFAULT_CONFIG, carry: Sequence[str] = ()
) -> DataFrame:
    """Return the visits with a valid timestamp in the configured year.

    Args:
        carry: Raw columns to pass through in addition to the standard ones.
    """
    visits = parse_visits(
        prefilter_year(raw_df, require_column(raw_df, VISIT_TIME_COLUMNS), config.year),
        config.time_zone,
        carry,
    )
    return with_visit_day(filter_year(visits, "visit_datetime", config.year))


def with_visit_day(visits: DataFrame) -> DataFrame:
    """Derive ``visit_day`` from the current value of ``visit_datetime``."""
    return visits.withColumn("visit_day", col("visit_datetime").cast("date"))


def union_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union parsed or prepared visit logs, tagging each row with its ``feed`` and casting ``card_no`` to string."""
    tagged_feeds = (
        visits.withColumns(
            {"feed": lit(feed), "card_no": col("card_no").cast("string")}
        )
        for feed, visits in feeds.items()
    )
    return reduce(DataFrame.unionByName, tagged_feeds)


def swap_side_prefixes(df: DataFrame) -> DataFrame:
    """Swap the ``entry_`` and ``visit_`` column prefixes, to match from visits to entries or to self-join a log."""
    prefix_map = {"entry": "visit", "visit": "entry"}
    name_parts = (name.partition("_") for name in df.columns)
    return df.toDF(
        *(
            prefix_map.get(prefix, prefix) + separator + suffix
            for prefix, separator, suffix in name_parts
        )
    )
