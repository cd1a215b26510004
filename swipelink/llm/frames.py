"""DataFrame helpers for passing input columns through an operator without name collisions."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    explode,
    struct,
    xxhash64,
)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as columns, replacing existing columns with the same names.

    The struct goes through ``explode`` so that it is evaluated once, even if downstream filters use its fields.
    """
    temp_name = "_" * (max(map(len, df.columns)) + 1)
    exploded_df = df.select("*", explode(array(struct_col)).alias(temp_name))
    return exploded_df.withColumns(
        {
            name: col(temp_name)[name]
            for name in exploded_df.schema[temp_name].dataType.names
        }
    ).drop(temp_name)


def pack_row(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct to avoid name collisions, and add ``extra_cols`` alongside it."""
    return df.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in extra_cols.items()),
    )


def unpack_row(df: DataFrame, *result_cols: str) -> DataFrame:
    """Undo :func:`pack_row`: flatten ``row`` and append ``result_cols``, replacing columns with the same names."""
    input_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in input_cols), *result_cols
    )


def document_key(doc_id: str, text: str) -> Column:
    """Build a non-null join key that distinguishes documents even when their ids are null or duplicated."""
    return struct(col(doc_id).alias("id"), xxhash64(text).alias("text_hash"))


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows by lowest hash, independently of partitioning and row order.

    Rows are pre-filtered by hash so that only candidates are shuffled. The cutoff comes from an approximate distinct
    count, with a margin of ten standard deviations each for the estimation error and the sampling error.
    """
    uniform_hash = xxhash64(*df.columns) / 2.0**64 + 0.5
    (approx_distinct,) = df.select(
        approx_count_distinct(uniform_hash, rsd=0.05)
    ).first()
    candidates_df = df.filter(
        uniform_hash * approx_distinct
        <= 1.5 * (max_rows + 10 * math.sqrt(max_rows) + 100)
    )
    return candidates_df.distinct().orderBy(uniform_hash).limit(max_rows)
