"""Stream-static and stream-stream linking of entries to visits."""

from __future__ import annotations

from abc import abstractmethod
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode, lit, sequence
from pyspark.sql.types import StructType

from swipelink.config import DEFAULT_CONFIG, LinkConfig
from swipelink.functions import times
from swipelink.operators.columns import require_column
from swipelink.operators.filters import (
    is_in_days,
    filter_matchable,
    filter_score,
    prefilter_days,
)
from swipelink.operators.joins import broadcast_if_small
from swipelink.operators.matching import (
    ENTRY_MATCH_COLUMNS,
    VISIT_MATCH_COLUMNS,
    best_match_join,
    find_candidate_names,
)
from swipelink.operators.prepare import (
    VISIT_TIME_COLUMNS,
    prepare_entries,
    prepare_visits,
)
from swipelink.operators.time_band import join_top_candidates_in_band
from swipelink.plans.linkage import link_entries
from swipelink.sources.parquet import partition_values, read_or_empty
from swipelink.streaming.tables import MicroBatchJob, DayPartitionedTable
from swipelink.workspace import materialize

# Boolean join key. On an entry: whether it is new. On a visit: whether this copy joins to the new entries.
_NEW_ENTRY_COLUMN = "for_new_entry"


class EntryLinker(MicroBatchJob):
    """Links a stream of entries against a complete, static visit log. Each batch reads only the days it covers."""

    def __init__(
        self,
        raw_entries: DataFrame,
        raw_visits: DataFrame,
        folder: str,
        config: LinkConfig = DEFAULT_CONFIG,
    ) -> None:
        config.rule.band.require_same_day("a streaming job")
        super().__init__(prepare_entries(raw_entries, config), folder)
        self.raw_visits, self.config = raw_visits, config
        visit_schema = prepare_visits(raw_visits, config).schema
        schema = self.stream.selectExpr(
            "entry_id", "entry_day AS day", "entry_datetime"
        ).schema
        schema.add("matched_lounge", "string").add(visit_schema["visit_id"]).add(
            "score", "double"
        ).add(visit_schema["card_no"])
        self._table = DayPartitionedTable(
            self.spark, f"{folder}/linked", schema, ["entry_id"]
        )

    def take_batch(self, batch: DataFrame, batch_id: int) -> None:
        entries = materialize(batch)
        days = partition_values(entries, "entry_day")
        if not days:
            return
        prefiltered = prefilter_days(
            self.raw_visits, require_column(self.raw_visits, VISIT_TIME_COLUMNS), days
        )
        visits = materialize(
            prepare_visits(prefiltered, self.config).filter(
                is_in_days("visit_day", days)
            )
        )
        linked = link_entries(entries, visits, self.config).withColumnRenamed(
            "entry_day", "day"
        )
        self._table.compact(days, batch_id)
        self._table.add(materialize(linked.select(self._table.schema.names)), batch_id)

    def read(self) -> DataFrame:
        return self._table.read().withColumnRenamed("day", "entry_day")


class _TwoStreamJob(MicroBatchJob):
    """Base class that manages state for two-stream jobs, where matching rows can arrive in any order, however late.

    A stream-stream join without a watermark would keep both logs in the state store and generate every pair. Instead,
    rows seen so far are kept in a Parquet table partitioned by day. Each batch reads only the affected days, and
    searches only the rows that are close in time to a new row from the other log.
    """

    def __init__(
        self, entries: DataFrame, visits: DataFrame, folder: str, config: LinkConfig
    ) -> None:
        config.rule.band.require_same_day("a streaming job")
        events = entries.unionByName(visits, allowMissingColumns=True)
        super().__init__(
            events.withColumn(
                "day", coalesce("entry_datetime", "visit_datetime").cast("date")
            ),
            folder,
        )
        self.rule = config.rule
        self._entry_columns = [*entries.columns, "day"]
        self._visit_columns = visits.columns
        self._seen = DayPartitionedTable(
            self.spark, f"{folder}/seen", self.stream.schema, ["entry_id", "visit_id"]
        )

    def take_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch)
        days = partition_values(batch, "day")
        history = self._within_reach(self._seen.open_history(days, batch_id), batch)
        events = materialize(
            batch.withColumn("is_new", lit(True)).union(history.select("*", lit(False)))
        )
        self._seen.add(batch, batch_id)
        # Join new entries to all visits and old entries to new visits only, so each pair is evaluated in one batch.
        entries = events.dropna(subset="entry_id")
        visits = events.dropna(subset="visit_id")
        is_new = col("is_new")
        late_visits = self._within_reach(visits.filter(is_new), entries.filter(~is_new))
        visits = visits.withColumn(_NEW_ENTRY_COLUMN, lit(True)).union(
            late_visits.withColumn(_NEW_ENTRY_COLUMN, lit(False))
        )
        entries = entries.select(*self._entry_columns, is_new.alias(_NEW_ENTRY_COLUMN))
        self._take_new_pairs(
            entries,
            visits.select(*self._visit_columns, _NEW_ENTRY_COLUMN),
            days,
            batch_id,
        )

    def _within_reach(self, events: DataFrame, candidates: DataFrame) -> DataFrame:
        """Keep events that have a candidate from the other log in the same or an adjacent time bucket.

        Buckets are ``band.seconds`` wide.
        """
        bucket = times.time_bucket_index(
            coalesce("entry_datetime", "visit_datetime"), self.rule.band.seconds
        )
        is_entry = col("entry_datetime").isNotNull()
        buckets = candidates.select(
            explode(sequence(bucket - 1, bucket + 1)).alias("_slot"),
            is_entry.alias("_of_entry"),
        )
        join_condition = (bucket == col("_slot")) & (is_entry == ~col("_of_entry"))
        return events.join(
            broadcast_if_small(buckets.distinct()), join_condition, "left_semi"
        )

    @abstractmethod
    def _take_new_pairs(
        self, entries: DataFrame, visits: DataFrame, days: list[date], batch_id: int
    ) -> None:
        """Process the entry-visit pairs that match on ``_NEW_ENTRY_COLUMN``; no earlier batch has evaluated them.

        The inputs may contain duplicate rows.
        """

    def _schema_of(self, *columns: str) -> StructType:
        return StructType([self.stream.schema[name] for name in columns])


class BestMatchTracker(_TwoStreamJob):
    """Tracks each entry's best match among the visits seen so far, and updates it when a better visit arrives."""

    def __init__(
        self,
        raw_entries: DataFrame,
        raw_visits: DataFrame,
        folder: str,
        config: LinkConfig = DEFAULT_CONFIG,
    ) -> None:
        entries = filter_matchable(prepare_entries(raw_entries, config)).select(
            "entry_id", *ENTRY_MATCH_COLUMNS
        )
        visits = prepare_visits(raw_visits, config).select(
            "visit_id", "card_no", *VISIT_MATCH_COLUMNS
        )
        super().__init__(entries, visits, folder, config)
        schema = self._schema_of(
            "entry_id", "entry_datetime", "visit_id", "card_no", "day"
        ).add("score", "double")
        self._table = DayPartitionedTable(
            self.spark, f"{folder}/matches", schema, ["entry_id"]
        )

    def _take_new_pairs(
        self, entries: DataFrame, visits: DataFrame, days: list[date], batch_id: int
    ) -> None:
        new_matches = best_match_join(entries, visits, self.rule, [_NEW_ENTRY_COLUMN])
        existing = self._table.open_days(days, batch_id)
        existing = existing.selectExpr(
            "entry_id", "score AS held_score", "visit_id AS held_visit"
        )
        is_better = "held_score IS NULL OR score > held_score OR (score = held_score AND visit_id < held_visit)"
        self._table.add(
            materialize(
                new_matches.join(existing, "entry_id", "left").filter(is_better)
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("day")


class OverdueEntryMonitor(_TwoStreamJob):
    """Raises an alert for each entry with no matching swipe loaded within ``hours`` of the entry.

    The stream records which entries were matched in time. Whether a deadline has passed depends on how complete the
    visit log is. Files arrive out of order, so the caller must supply that cutoff to :meth:`raise_alerts`.
    """

    def __init__(
        self,
        raw_entries: DataFrame,
        raw_visits: DataFrame,
        folder: str,
        config: LinkConfig = DEFAULT_CONFIG,
        hours: int = 24,
    ) -> None:
        deadline = (col("entry_datetime") + times.seconds(hours * 3600)).alias(
            "deadline"
        )
        entries = filter_matchable(prepare_entries(raw_entries, config))
        entries = entries.select(
            "entry_id",
            col("entry_site").alias("site_key"),
            deadline,
            *ENTRY_MATCH_COLUMNS,
        )
        visits = prepare_visits(raw_visits, config, carry=["loaded_at"]).select(
            "visit_id", "loaded_at", *VISIT_MATCH_COLUMNS
        )
        super().__init__(entries, visits, folder, config)
        self._served = DayPartitionedTable(
            self.spark,
            f"{folder}/served",
            self._schema_of("entry_id", "day"),
            ["entry_id"],
        )
        self._alert_schema = self._schema_of("entry_id", "site_key", "deadline")

    def _take_new_pairs(
        self, entries: DataFrame, visits: DataFrame, days: list[date], batch_id: int
    ) -> None:
        names = filter_score(
            find_candidate_names(entries, visits, self.rule, [_NEW_ENTRY_COLUMN]),
            self.rule.threshold,
        )
        first_loaded = join_top_candidates_in_band(
            names,
            visits,
            ["loaded_at"],
            self.rule.band,
            ["visit_key", _NEW_ENTRY_COLUMN],
        )
        matched_in_time = (
            first_loaded.filter("loaded_at <= deadline")
            .select("entry_id", "day")
            .distinct()
        )
        self._served.compact(days, batch_id)
        self._served.add(materialize(matched_in_time), batch_id)

    def raise_alerts(self, loaded_through: datetime = datetime.max) -> None:
        """Write alerts for overdue entries, assuming all visits loaded up to ``loaded_through`` have been processed.

        Call this between runs of the stream. Existing alerts are not raised again.
        """
        entries = self._seen.read().select(self._alert_schema.names)
        due = entries.filter(
            col("deadline") <= times.timestamp_literal(loaded_through.isoformat())
        )
        excluded_ids = (
            self._served.read().select("entry_id").union(self.read().select("entry_id"))
        )
        due.join(excluded_ids, "entry_id", "left_anti").distinct().write.parquet(
            f"{self.folder}/alerts", mode="append"
        )

    def read(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.folder}/alerts", self._alert_schema)
