"""Parquet tables with idempotent micro-batch writes, since a batch is replayed if it stops between write and commit."""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, struct
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from swipelink.operators.ranking import top_n_per_group
from swipelink.sources.parquet import (
    exists,
    read_or_empty,
    replace_partitions,
    repartition_for_write,
    list_partitions,
)

WRITES_PER_DAY = 16
_DAY_AND_WRITE_ID_PATTERN = re.compile(r"/day=([^/]+)/part-\d+-([^/.]+)[^/]*$")


class MicroBatchJob(ABC):
    """Base class for jobs that process ``stream`` in micro-batches and persist all output and state in ``folder``."""

    def __init__(
        self, stream: DataFrame, folder: str, output_mode: str = "append"
    ) -> None:
        self.spark = stream.sparkSession
        self.stream = stream
        self.folder = folder
        self._output_mode = output_mode

    def writer(self) -> DataStreamWriter:
        """Return the stream writer, which can be started with any trigger."""
        writer = self.stream.writeStream.foreachBatch(self.take_batch).outputMode(
            self._output_mode
        )
        return writer.option("checkpointLocation", f"{self.folder}/checkpoint")

    @abstractmethod
    def take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch and persist the result. Implementations must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the results written so far."""


def create_parquet_writer(stream: DataFrame, path: str) -> DataStreamWriter:
    """Create an exactly-once Parquet append writer that checkpoints next to the table."""
    return stream.writeStream.format("parquet").options(
        path=path, checkpointLocation=f"{path}_checkpoint"
    )


class DayPartitionedTable:
    """A merge-on-read table, partitioned by day, with one current row per day and ``key``.

    Each batch appends rows tagged with its batch id, and reads keep the latest row per key. Replaying a batch is
    therefore idempotent, and a batch's cost depends only on the partitions it touches, not on the total history. A
    partition that has accumulated :data:`WRITES_PER_DAY` writes is compacted by the next batch that touches it.

    Args:
        schema: The row schema, which must include the date column ``day``.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, key: Sequence[str]
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = key
        self._stored_schema = StructType(list(schema)).add("batch_id", "long")

    def read(self) -> DataFrame:
        """Return the latest row for each day and key."""
        return self._current(
            read_or_empty(self.spark, self.path, self._stored_schema)
        ).select(self.schema.names)

    def compact(self, days: Collection[date], batch_id: int) -> None:
        """Compact the partitions in ``days`` that have too many files. Call this before the batch's :meth:`add`."""
        self._compact(self._read_days(days), batch_id)

    def open_days(self, days: Collection[date], batch_id: int) -> DataFrame:
        """Run :meth:`compact` on ``days`` and return their latest rows from before this batch."""
        return self._current(self._added_before(days, batch_id)).select(
            self.schema.names
        )

    def open_history(self, days: Collection[date], batch_id: int) -> DataFrame:
        """Like :meth:`open_days`, but skip the deduplication shuffle, so a key may appear more than once."""
        return self._added_before(days, batch_id).select(self.schema.names)

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Upsert ``df`` by day and key. The input is evaluated twice."""
        tagged_df = df.select(
            *self.schema.names, lit(batch_id).cast("long").alias("batch_id")
        )
        repartition_for_write(tagged_df, "day", struct(*self.key)).write.parquet(
            self.path, mode="append", partitionBy="day"
        )

    def _current(self, stored_df: DataFrame) -> DataFrame:
        return top_n_per_group(stored_df, ["day", *self.key], [desc("batch_id")])

    def _added_before(self, days: Collection[date], batch_id: int) -> DataFrame:
        stored_df = self._read_days(days)
        if self._compact(stored_df, batch_id):
            stored_df = self._read_days(days)
        return stored_df.filter(col("batch_id") < batch_id)

    def _read_days(self, days: Collection[date | str]) -> DataFrame:
        existing_days = list_partitions(self.spark, self.path, "day") & set(
            map(str, days)
        )
        reader = self.spark.read.schema(self._stored_schema)
        if not existing_days:
            return reader.parquet()
        return reader.option("basePath", self.path).parquet(
            *(f"{self.path}/day={day}" for day in existing_days)
        )

    def _compact(self, stored_df: DataFrame, batch_id: int) -> bool:
        """Compact the fragmented partitions of ``stored_df`` and return whether any were rewritten.

        All of them are fully staged before any is overwritten. A replayed batch that finds the staged data repeats
        only the overwrite, which restores any partition lost to a failure partway through it.
        """
        staging_root = f"{self.path}_staged"
        staged_path = f"{staging_root}/staged_by={batch_id}"
        if not (
            exists(self.spark, f"{staging_root}/_SUCCESS")
            and exists(self.spark, staged_path)
        ):
            # File names from the same write differ only in the task number.
            writes = {
                _DAY_AND_WRITE_ID_PATTERN.search(file).groups()
                for file in stored_df.inputFiles()
            }
            days_to_compact = [
                day
                for day, count in Counter(day for day, _ in writes).items()
                if count >= WRITES_PER_DAY
            ]
            if not days_to_compact:
                return False
            latest_df = self._current(
                self._read_days(days_to_compact).filter(col("batch_id") < batch_id)
            )
            writer = latest_df.withColumn("staged_by", lit(batch_id)).write.option(
                "partitionOverwriteMode", "static"
            )
            writer.parquet(staging_root, mode="overwrite", partitionBy="staged_by")
        compacted_df = read_or_empty(self.spark, staged_path, self._stored_schema)
        replace_partitions(
            repartition_for_write(compacted_df, "day", struct(*self.key)),
            self.path,
            "day",
        )
        return True
