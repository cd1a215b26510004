"""Streaming Parquet file sources for the logs."""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, xxhash64
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from swipelink.operators.columns import find_column

# Number of rows sampled to choose the range boundaries for a replay.
_BOUNDARY_SAMPLE_SIZE = 1000


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType, files_per_batch: int
) -> DataFrame:
    """Read the Parquet files that land in ``folder`` as a stream."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def replay(df: DataFrame, landing_folder: str, num_batches: int = 3) -> DataFrame:
    """Replay a stored log as a stream of about ``num_batches`` micro-batches, to backfill a job.

    Rows are copied unchanged to files that each cover one range of ``loaded_at``, falling back to the first column.
    The ranges are written sequentially, which avoids a shuffle and lets them arrive in order.
    """
    order_col = find_column(df, ["loaded_at", df.columns[0]])
    for i, chunk in enumerate(_split_by_range(df, order_col, num_batches)):
        chunk.write.parquet(landing_folder, mode="append" if i else "error")
    files = df.sparkSession.read.schema(df.schema).parquet(landing_folder).inputFiles()
    return read_parquet_stream(
        df.sparkSession, landing_folder, df.schema, math.ceil(len(files) / num_batches)
    )


def _split_by_range(
    df: DataFrame, order_col: str, num_ranges: int
) -> Iterator[DataFrame]:
    """Split ``df`` into ``num_ranges`` ascending, similarly sized ranges of ``order_col``. Nulls go in the first."""
    sample = (
        df.orderBy(xxhash64(order_col, df.columns[0]))
        .select(order_col)
        .limit(_BOUNDARY_SAMPLE_SIZE)
    )
    # Collect as strings so that timestamps avoid Python's time zone conversion and year limits.
    values = [
        value
        for (value,) in sample.orderBy(order_col)
        .select(col(order_col).cast("string"))
        .collect()
    ] or [None]
    for i in range(1, num_ranges):
        boundary = lit(values[len(values) * i // num_ranges]).cast(
            df.schema[order_col].dataType
        )
        in_later_range = coalesce(
            col(order_col) >= boundary, col(order_col).isNotNull()
        )
        yield df.filter(~in_later_range)
        df = df.filter(in_later_range)
    yield df


def run_available_now(*writers: DataStreamWriter) -> None:
    """Run the writers concurrently until they have processed all available data."""
    queries = []
    try:
        queries.extend(writer.trigger(availableNow=True).start() for writer in writers)
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
