"""Helpers for reading Parquet tables and overwriting or upserting into their partitions."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    create_map,
    lit,
    pmod,
    raise_error,
    regexp_replace,
    shiftleft,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import StructType

from swipelink.operators.columns import find_column, require_column
from swipelink.operators.joins import broadcast_if_small

ROWS_PER_FILE = 2_000_000
# Each write task sorts its rows; this many fit in memory even when the rows are wide.
ROWS_PER_WRITER = 100_000
# Skip repartitioning when the input has more splits than this.
_SPLIT_COUNT_THRESHOLD = 32
# Also skip it when the largest split holds at most this multiple of the average rows per core.
_SPLIT_SKEW_FACTOR = 2
# A synthetic row id is the file index followed by this many bits for the row's position in the file.
_POSITION_BITS = 36


def scan_parquet(
    spark: SparkSession, path: str, row_id: str | None = None
) -> DataFrame:
    """Read a Parquet file or directory using its stored schema.

    Args:
        row_id: Id column to add if missing, ordered by file name and row position. Ties then resolve to the
            earliest row, and unlike a Spark-generated id, it is deterministic across scans.
    """
    df = spark.read.parquet(path)
    if row_id is None or find_column(df, [row_id]):
        return df
    files = sorted(df.inputFiles())
    file_ids = spark.createDataFrame(
        list(enumerate(files)), "_file_number long, _file string"
    )
    # Normalize URIs with no host: inputFiles() returns file:///a, while the metadata column has file:/a.
    normalized_uri = regexp_replace("_file", ":/+", ":/")
    indexed = df.select(
        "*",
        col("_metadata.file_path").alias("_file"),
        col("_metadata.row_index").alias(row_id),
    )
    indexed = indexed.withColumn("_file", normalized_uri)
    indexed = indexed.join(
        broadcast_if_small(file_ids.withColumn("_file", normalized_uri)),
        "_file",
        "left",
    )
    file_id = coalesce(
        "_file_number", raise_error(concat(lit("unlisted file "), "_file"))
    )
    return indexed.withColumn(
        row_id, shiftleft(file_id, _POSITION_BITS) + col(row_id)
    ).drop("_file", "_file_number")


def repartition_across_cores(df: DataFrame, row_id: str) -> DataFrame:
    """Repartition a mid-sized log across all cores before parsing.

    Files of a few megabytes often hold a single row group, which only one task can parse. Tiny logs are not worth
    the shuffle, and large ones already have enough row groups. Every action on the result repeats the shuffle, so
    the row counts per split are checked for skew first.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        len(df.inputFiles())
        < df.rdd.getNumPartitions()
        <= min(cores, _SPLIT_COUNT_THRESHOLD)
    ):
        sizes = partition_sizes(
            df.select(spark_partition_id().alias("split")), "split"
        ).values()
        if (
            max(sizes, default=0) * cores > _SPLIT_SKEW_FACTOR * sum(sizes)
            or len(sizes) == 1
        ):
            return df.repartition(cores, require_column(df, [row_id]))
    return df


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether the file or directory exists, resolving the file system from ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(
        hadoop_path
    )


def list_partitions(spark: SparkSession, path: str, partition: str) -> set[str]:
    """List partition values from the directory names directly under ``path``, without listing their contents."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    names = (
        [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )
    return {
        name.removeprefix(f"{partition}=")
        for name in names
        if name.startswith(f"{partition}=")
    }


def read_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a table, or return an empty DataFrame with ``schema`` if it does not exist yet."""
    return spark.read.schema(schema).parquet(*([path] if exists(spark, path) else []))


def partition_values(df: DataFrame, column: str) -> list:
    """Collect the sorted distinct values of a partition column. Cardinality is low: days, months or years."""
    return sorted(value for (value,) in df.select(column).distinct().collect())


def partition_sizes(df: DataFrame, column: str) -> dict:
    """Return the row count for each value of a partition column."""
    return dict(df.groupBy(column).count().collect())


def repartition_for_write(
    df: DataFrame, partition: str, row_id: Column | str, sizes: Mapping | None = None
) -> DataFrame:
    """Repartition to write one file per table partition, splitting large partitions across several tasks.

    Args:
        sizes: Precomputed result of :func:`partition_sizes`, if available.
    """
    sizes = partition_sizes(df, partition) if sizes is None else sizes
    return df.repartition(
        count_write_tasks(df.sparkSession, sizes),
        partition,
        file_number(partition, row_id, sizes),
    )


def file_number(partition: str, row_id: Column | str, sizes: Mapping) -> Column:
    """Return a row's output file index within its partition, given the :func:`partition_sizes`."""
    file_counts = [
        (value, math.ceil(size / ROWS_PER_FILE))
        for value, size in sizes.items()
        if size > ROWS_PER_FILE
    ]
    if not file_counts:
        return lit(0)
    return pmod(
        xxhash64(row_id),
        create_map(*map(lit, chain.from_iterable(file_counts)))[col(partition)],
    )


def count_write_tasks(spark: SparkSession, sizes: Mapping) -> int:
    """Return the number of write tasks for a table with the given :func:`partition_sizes`."""
    return max(
        spark.sparkContext.defaultParallelism, sum(sizes.values()) // ROWS_PER_WRITER
    )


def replace_partitions(df: DataFrame, path: str, *partition_cols: str) -> None:
    """Overwrite only the partitions present in ``df``, using dynamic partition overwrite.

    Spark writes to a staging directory and swaps on commit, so a failed task leaves the table unchanged.
    """
    df.write.partitionBy(*partition_cols).option(
        "partitionOverwriteMode", "dynamic"
    ).parquet(path, mode="overwrite")


def truncate_partitions(
    template_df: DataFrame, path: str, partition: str, values: Iterable
) -> None:
    """Overwrite each given partition with an empty file, taking the schema from ``template_df``."""
    for value in values:
        template_df.drop(partition).filter("false").write.parquet(
            f"{path}/{partition}={value}", mode="overwrite"
        )


def merged_partitions(
    updates: DataFrame, path: str, key: Sequence[str], partition: str
) -> DataFrame:
    """Return the contents of the affected partitions with ``updates`` upserted by ``key``."""
    existing = read_or_empty(updates.sparkSession, path, updates.schema)
    affected = existing.filter(
        col(partition).isin(partition_values(updates, partition))
    )
    return updates.unionByName(
        affected.join(broadcast_if_small(updates.select(*key)), list(key), "left_anti")
    )
