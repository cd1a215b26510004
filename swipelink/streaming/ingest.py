"""Streaming ingestion of raw visit logs into cleaned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, isnull, struct
from pyspark.sql.streaming import DataStreamWriter

from swipelink.operators.derive import resolve_event_time
from swipelink.operators.filters import filter_year
from swipelink.operators.prepare import VISIT_TIME_COLUMNS, parse_visits, with_visit_day
from swipelink.sources.parquet import read_or_empty
from swipelink.streaming.tables import create_parquet_writer

# Assign each day's rows to tasks in id ranges of this size, to keep the file count low while splitting up busy days.
IDS_PER_FILE = 1 << 20


class VisitIngest:
    """Parses visits into a table partitioned by day and quarantines rows without a parseable timestamp."""

    def __init__(
        self, raw_visits: DataFrame, folder: str, time_zone: str = "UTC"
    ) -> None:
        self.spark = raw_visits.sparkSession
        self.folder = folder
        parsed = parse_visits(
            raw_visits.withColumn("_row", struct("*")), time_zone, carry=["_row"]
        )
        self._unreadable = parsed.filter(isnull("visit_datetime")).select("_row.*")
        self._visits = with_visit_day(
            filter_year(parsed, "visit_datetime", None)
        ).selectExpr(
            "visit_id",
            "visit_day",
            "visit_datetime",
            "visit_key AS person_key",
            "visit_site AS site_key",
            "card_no",
        )

    def writers(self) -> tuple[DataStreamWriter, DataStreamWriter]:
        """Return the stream writers for the visits table and the quarantine table."""
        num_partitions = self.spark.sparkContext.defaultParallelism
        partitioned = self._visits.repartition(
            num_partitions, "visit_day", floor(col("visit_id") / IDS_PER_FILE)
        )
        return (
            create_parquet_writer(partitioned, f"{self.folder}/visits").partitionBy(
                "visit_day"
            ),
            create_parquet_writer(self._unreadable, f"{self.folder}/quarantine"),
        )

    def read(self) -> DataFrame:
        """Read the visits ingested so far."""
        return read_or_empty(
            self.spark, f"{self.folder}/visits", self._visits.schema
        ).select(self._visits.columns)

    def read_quarantine(self) -> DataFrame:
        """Read the raw rows quarantined so far."""
        return read_or_empty(
            self.spark, f"{self.folder}/quarantine", self._unreadable.schema
        )


class VisitDeduplicator:
    """Deduplicates redelivered swipes by ``visit_id`` and stores each with its parsed ``visit_datetime``.

    Duplicates can arrive arbitrarily late, so the state store retains every id. For large logs, use the RocksDB
    provider, as ``build_session`` does.
    """

    def __init__(
        self, raw_visits: DataFrame, folder: str, time_zone: str = "UTC"
    ) -> None:
        self.spark = raw_visits.sparkSession
        self.path = f"{folder}/visits"
        self._visits = resolve_event_time(
            raw_visits.dropDuplicates(["visit_id"]), VISIT_TIME_COLUMNS, time_zone
        )

    def writer(self) -> DataStreamWriter:
        """Return the stream writer, which can be started with any trigger."""
        return create_parquet_writer(self._visits, self.path)

    def read(self) -> DataFrame:
        """Read the deduplicated swipes written so far."""
        return read_or_empty(self.spark, self.path, self._visits.schema)
