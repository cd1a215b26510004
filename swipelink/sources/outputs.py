"""The two tables that the linkage writes to its output directory::

daily/entry_day=2025-03-10/                   all entries for the day, matched or not
audit/audit_year=2025/audit_day=2025-03-10/   matches for the day, nested under the audit year
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.types import StructType

from swipelink.sources.parquet import (
    truncate_partitions,
    partition_sizes,
    replace_partitions,
    repartition_for_write,
    list_partitions,
)


class Outputs:
    """Reads and writes the tables in one output directory. Write failures raise an exception."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder
        self.daily_path = f"{folder}/daily"
        self.audit_path = f"{folder}/audit"
        self._daily_schema: StructType | None = None

    def write_daily(self, daily: DataFrame, arranged: bool = False) -> None:
        """Overwrite the days in ``daily``. Set ``arranged`` to skip the shuffle if it is already partitioned by day."""
        partitioned = (
            daily if arranged else repartition_for_write(daily, "entry_day", "entry_id")
        )
        replace_partitions(partitioned, self.daily_path, "entry_day")
        self._daily_schema = daily.schema

    def clear_days(self, template_df: DataFrame, days: Collection[date]) -> None:
        """Truncate the daily partitions for ``days``, skipping any that do not exist."""
        existing_days = list_partitions(self.spark, self.daily_path, "entry_day")
        truncate_partitions(
            template_df,
            self.daily_path,
            "entry_day",
            existing_days & set(map(str, days)),
        )

    def read_daily(self) -> DataFrame:
        """Read the daily table. After a write, the cached schema allows reading a table with no partitions."""
        reader = (
            self.spark.read.schema(self._daily_schema)
            if self._daily_schema
            else self.spark.read
        )
        return reader.parquet(self.daily_path)

    def write_audit(
        self,
        audit: DataFrame,
        years: Collection[int],
        days: Collection[date] | None = None,
    ) -> None:
        """Overwrite the audit partitions for ``years``, or only for ``days`` if given, leaving other days untouched.

        Days with no matches are truncated. A year with no matches gets an empty audit with the same schema.
        """
        dated = audit.withColumns(
            {"audit_year": F.year("entry_datetime"), "audit_day": col("entry_day")}
        )
        sizes = partition_sizes(dated, "audit_day")
        partitioned = repartition_for_write(
            dated, "audit_day", struct("entry_name", "entry_datetime"), sizes
        )
        replace_partitions(partitioned, self.audit_path, "audit_year", "audit_day")
        for year in years:
            existing_days = list_partitions(
                self.spark, self._year_path(year), "audit_day"
            )
            target_days = (
                existing_days if days is None else existing_days & set(map(str, days))
            )
            days_to_truncate = (
                target_days - set(sizes) if existing_days else [date(year, 1, 1)]
            )
            truncate_partitions(
                audit, self._year_path(year), "audit_day", days_to_truncate
            )

    def update_audit(self, audit: DataFrame, days: Collection[date]) -> None:
        """Overwrite the audit partitions for ``days`` with ``audit``."""
        self.write_audit(audit, {day.year for day in days}, days)

    def read_audit(self, year: int | None = None) -> DataFrame:
        """Read the audit table for ``year``, or for all years if omitted."""
        path = self.audit_path if year is None else self._year_path(year)
        return self.spark.read.parquet(path).drop("audit_year", "audit_day")

    def _year_path(self, year: int) -> str:
        return f"{self.audit_path}/audit_year={year}"
