"""Linkage in batches of days, so that an interrupted run can resume instead of starting over.

Each batch writes its daily partitions, then its matches to ``progress/matches``, and only then commits its days to
``progress/days``. An uncommitted day is treated as incomplete, whatever its partition holds, and is fully overwritten.
Progress is tracked per job name: to link new inputs into the same folder, use a new name.
"""

from __future__ import annotations

import logging
import uuid
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, lit, year

from swipelink.config import DEFAULT_CONFIG, LinkConfig
from swipelink.operators.coverage import distinct_days
from swipelink.operators.prepare import prepare_entries
from swipelink.plans.linkage import link_records
from swipelink.plans.validation import shared_years
from swipelink.sources.outputs import Outputs
from swipelink.sources.parquet import exists, partition_values, read_or_empty

log = logging.getLogger(__name__)

# An interruption loses at most one batch of work, and each batch scans the parts of the logs near its days.
DAYS_PER_BATCH = 183


class ResumableRun:
    """A single run of the job. Progress from earlier runs is recovered entirely from the output folder."""

    def __init__(
        self,
        raw_entries: DataFrame,
        raw_visits: DataFrame,
        output_folder: str,
        config: LinkConfig = DEFAULT_CONFIG,
        job_name: str = "link_records",
    ) -> None:
        overlapping_years = shared_years(raw_entries, raw_visits, config)
        self.years = overlapping_years if config.year is None else [config.year]
        self.raw_entries = raw_entries
        self.raw_visits = raw_visits
        self.config = config
        self.job_name = job_name
        self.spark = raw_entries.sparkSession
        self.outputs = Outputs(self.spark, output_folder)
        progress_path = f"{output_folder}/progress/{job_name}-{config.year or 'all'}"
        self._days_path = f"{progress_path}/days"
        self._matches_path = f"{progress_path}/matches"
        self._done_path = f"{progress_path}/done"

    def pending_days(self) -> list[date]:
        """Return the days that no run has committed yet, in order."""
        days = distinct_days(prepare_entries(self.raw_entries, self.config)).filter(
            year("entry_day").isin(self.years)
        )
        return partition_values(
            days.join(self._finished(), "entry_day", "left_anti"), "entry_day"
        )

    def link_days(self, days: list[date]) -> None:
        """Link, write and commit one batch of days."""
        attempt_id = lit(uuid.uuid4().hex).alias("attempt")
        result = link_records(self.raw_entries, self.raw_visits, self.config, days)
        self.outputs.write_daily(result.daily, arranged=True)
        result.audit.select("*", attempt_id).write.parquet(
            self._matches_path, mode="append"
        )
        exploded_days = explode(lit(days).cast("array<date>")).alias("entry_day")
        self.spark.range(1, numPartitions=1).select(
            exploded_days, attempt_id
        ).write.parquet(self._days_path, mode="append")
        result.report(self.job_name)

    def finish(self, days_per_batch: int = DAYS_PER_BATCH) -> Outputs:
        """Link the pending days and write the audit. After this succeeds, later runs are no-ops."""
        if exists(self.spark, self._done_path):
            return self.outputs
        pending = self.pending_days()
        for start in range(0, len(pending), days_per_batch):
            self.link_days(pending[start : start + days_per_batch])
        if not exists(self.spark, self._days_path):
            self.link_days(
                []
            )  # There are no entries, but the audit still needs a schema

        # Exclude orphaned matches from attempts that were interrupted before committing their days.
        committed_days = self._finished().withColumn(
            "entry_day", col("entry_day").cast("string")
        )
        matches = self.spark.read.parquet(self._matches_path)
        audit = (
            matches.join(committed_days, ["entry_day", "attempt"], "left_semi")
            .select(matches.columns)
            .drop("attempt")
        )
        self.outputs.write_audit(
            audit, self.years, partition_values(self._finished(), "entry_day")
        )
        log.info("%s: finished, with %d matches in all", self.job_name, audit.count())
        committed_days.agg(count("*").alias("days")).write.parquet(self._done_path)
        return self.outputs

    def _finished(self) -> DataFrame:
        return read_or_empty(
            self.spark, self._days_path, "entry_day date, attempt string"
        )
