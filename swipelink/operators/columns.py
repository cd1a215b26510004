"""Column resolution for logs whose schemas vary by supplier."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit


class MissingColumnError(ValueError):
    """Raised when a log is missing a required column."""


def find_column(df: DataFrame, candidates: Iterable[str]) -> str | None:
    """Return the actual column name of the first case-insensitive match in ``candidates``, or None."""
    columns_by_lower = {name.lower(): name for name in df.columns}
    return next(
        (
            columns_by_lower[name.lower()]
            for name in candidates
            if name.lower() in columns_by_lower
        ),
        None,
    )


def require_column(df: DataFrame, candidates: Sequence[str]) -> str:
    """Like :func:`find_column`, but raise :class:`MissingColumnError` if no candidate exists."""
    column = find_column(df, candidates)
    if column is None:
        raise MissingColumnError(
            f"no column {' or '.join(candidates)} among {df.columns}"
        )
    return column


def column_or_null(df: DataFrame, candidates: Iterable[str]) -> Column:
    """Return the first existing column in ``candidates``, or a null string literal."""
    column = find_column(df, candidates)
    return col(column) if column else lit(None).cast("string")


def conform_columns(
    df: DataFrame,
    aliases: Mapping[str, Sequence[str]],
    required: Iterable[Sequence[str]] = (),
) -> DataFrame:
    """Validate that required columns exist and rename columns to their standard names.

    Args:
        aliases: Maps each standard name to its aliases. An alias is renamed only if the standard
            name itself is absent.
        required: Groups of column names. At least one column from each group must exist.
    """
    for candidates in required:
        require_column(df, candidates)
    resolved = {
        find_column(df, (name, *alias_names)): name
        for name, alias_names in aliases.items()
    }
    renames = {old: new for old, new in resolved.items() if old not in (None, new)}
    return df.withColumnsRenamed(renames) if renames else df
