"""A persisted copy of the entry log that supports upserting front-desk corrections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, isnull, lit, struct, when
from pyspark.sql.types import StructType

from swipelink.functions.times import format_month
from swipelink.operators.columns import column_or_null
from swipelink.operators.joins import broadcast_if_small
from swipelink.operators.ranking import top_n_per_group
from swipelink.sources.parquet import (
    merged_partitions,
    replace_partitions,
    repartition_for_write,
)
from swipelink.workspace import materialize

# Columns that define the version order of an entry's corrections.
VERSION_COLUMNS = ("changed_at", "correction_id")
# Corrections never change the load month, so an entry never moves between partitions.
PARTITION_COLUMN = "load_month"
METADATA_COLUMNS = (*VERSION_COLUMNS, "voided", PARTITION_COLUMN)


def latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest correction for each entry."""
    return top_n_per_group(
        corrections, ["entry_id"], [desc(name) for name in VERSION_COLUMNS]
    )


class EntryLog:
    """The persisted entry log. Each row has an ``origin``: 'kept', 'corrected' or 'added'.

    Each row stores the version of its last applied correction, and voided entries are kept as tombstones. Merges
    are therefore idempotent, and corrections may arrive out of order and in any number of batches.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        self._schema: StructType | None = None

    def store(self, raw_entries: DataFrame) -> None:
        """Initialize the log from the raw entries. Fails if the path already exists."""
        entries = raw_entries.withColumns(
            {
                "origin": lit("kept"),
                "changed_at": lit(None).cast("timestamp_ntz"),
                "correction_id": lit(None).cast("long"),
                "voided": lit(False),
                PARTITION_COLUMN: _month_partition_value(
                    format_month(column_or_null(raw_entries, ["loaded_at"]))
                ),
            }
        )
        repartition_for_write(entries, PARTITION_COLUMN, "entry_id").write.partitionBy(
            PARTITION_COLUMN
        ).parquet(self.path)
        self._schema = entries.schema

    def read(self) -> DataFrame:
        """Return the entries that are not voided."""
        return self._stored().filter(~col("voided")).drop(*METADATA_COLUMNS)

    def merge(self, corrections: DataFrame) -> None:
        """Upsert corrections newer than the stored version, rewriting only the affected month partitions."""
        stored = self._stored()
        affected = stored.join(
            broadcast_if_small(corrections.select("entry_id").distinct()),
            "entry_id",
            "left_semi",
        )
        existing = affected.select("entry_id", struct("*").alias("old"))
        joined = latest_corrections(corrections).join(existing, "entry_id", "left")
        is_newer = isnull("old.correction_id") | (
            struct(*VERSION_COLUMNS)
            > struct(*(f"old.{name}" for name in VERSION_COLUMNS))
        )

        column_exprs = {
            name: col(name) if name in corrections.columns else col("old")[name]
            for name in stored.columns
        }
        column_exprs["origin"] = when(
            col("old.origin") != "added", "corrected"
        ).otherwise("added")
        column_exprs[PARTITION_COLUMN] = _month_partition_value(
            col("old")[PARTITION_COLUMN]
        )
        changes = materialize(
            joined.filter(is_newer).select(
                *(expr.alias(name) for name, expr in column_exprs.items())
            )
        )
        merged = materialize(
            merged_partitions(changes, self.path, ["entry_id"], PARTITION_COLUMN)
        )
        replace_partitions(
            repartition_for_write(merged, PARTITION_COLUMN, "entry_id"),
            self.path,
            PARTITION_COLUMN,
        )

    def _stored(self) -> DataFrame:
        return (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        ).parquet(self.path)


def _month_partition_value(month: Column) -> Column:
    return coalesce(month, lit("unknown"))
