"""Streaming aggregations of lounge activity: traffic per site and sessions per card."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    explode,
    lit,
    sequence,
    transform,
    unix_date,
)

from swipelink.config import DEFAULT_CONFIG, LinkConfig
from swipelink.functions import times
from swipelink.functions.text import is_usable_card
from swipelink.operators.filters import eligibility_predicate, filter_year
from swipelink.operators.prepare import parse_entries, prepare_visits
from swipelink.sources.parquet import partition_values
from swipelink.streaming.tables import MicroBatchJob, DayPartitionedTable
from swipelink.workspace import materialize


class SiteTraffic(MicroBatchJob):
    """Maintains entry counts per site and time window, including how many entries are eligible for linking."""

    def __init__(
        self,
        raw_entries: DataFrame,
        folder: str,
        config: LinkConfig = DEFAULT_CONFIG,
        window_minutes: int = 15,
    ) -> None:
        flagged = raw_entries.withColumn(
            "eligible", eligibility_predicate(raw_entries, config.eligibility)
        )
        entries = filter_year(
            parse_entries(flagged, config.time_zone, carry=["eligible"]),
            "entry_datetime",
            None,
        )
        window_start = times.time_bucket_start(
            col("entry_datetime"), window_minutes * 60
        )
        counts = entries.groupBy(
            col("entry_site").alias("site_key"), window_start.alias("window_start")
        ).agg(
            count("*").alias("entries"),
            count_if("eligible").alias("pass_entries"),
            count_if(col("eligible") & (col("entry_key") == "")).alias(
                "nameless_entries"
            ),
        )
        super().__init__(
            counts.withColumn("day", col("window_start").cast("date")),
            folder,
            output_mode="update",
        )
        self._table = DayPartitionedTable(
            self.spark,
            f"{folder}/counts",
            self.stream.schema,
            ["site_key", "window_start"],
        )

    def take_batch(self, batch: DataFrame, batch_id: int) -> None:
        changed_counts = materialize(batch)
        self._table.compact(partition_values(changed_counts, "day"), batch_id)
        self._table.add(changed_counts, batch_id)

    def read(self) -> DataFrame:
        return self._table.read().drop("day")


class CardSessions(MicroBatchJob):
    """Sessionizes each card's swipes, allowing at most ``gap_minutes`` between consecutive swipes in a session.

    Spark's session windows need a watermark to emit results, which would drop a late swipe that bridges two old
    sessions. Instead, new swipes are merged with nearby stored sessions. A session is stored in every day partition
    it spans, so a batch only needs to read the days around its own swipes.
    """

    def __init__(
        self,
        raw_visits: DataFrame,
        folder: str,
        gap_minutes: int = 15,
        time_zone: str = "UTC",
    ) -> None:
        visits = prepare_visits(raw_visits, LinkConfig(year=None, time_zone=time_zone))
        swipes = visits.filter(is_usable_card(col("card_no"))).selectExpr(
            "card_no",
            "visit_datetime AS first_swipe",
            "visit_datetime AS last_swipe",
            "1L AS swipes",
            "visit_id AS first_visit_id",
        )
        super().__init__(swipes, folder)
        self.gap_seconds = gap_minutes * 60
        schema = swipes.withColumn("day", _explode_days_spanned()).schema
        self._table = DayPartitionedTable(
            self.spark, f"{folder}/sessions", schema, ["card_no", "first_swipe"]
        )

    def take_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Swipes in one gap-sized time bucket share a session, so even a hot card reduces to one row per bucket.
        incoming = materialize(
            _merge_partial_sessions(
                batch.withColumn(
                    "stay",
                    times.time_bucket_index(col("first_swipe"), self.gap_seconds),
                )
            )
        )
        days = partition_values(
            incoming.select(_explode_days_spanned(self.gap_seconds).alias("day")), "day"
        )
        existing = (
            self._table.open_days(days, batch_id)
            .filter("swipes > 0")
            .drop("day")
            .distinct()
        )
        self._table.add(
            self._changes(incoming, existing).withColumn(
                "day", _explode_days_spanned()
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        return (
            self._table.read()
            .filter("swipes > 0 AND day = date(first_swipe)")
            .drop("day")
        )

    def _changes(self, incoming: DataFrame, existing: DataFrame) -> DataFrame:
        gap = times.seconds(self.gap_seconds)
        time_bounds = incoming.groupBy("card_no").agg(
            (F.min("first_swipe") - gap).alias("since"),
            (F.max("last_swipe") + gap).alias("until"),
        )
        nearby = existing.join(time_bounds, "card_no").filter(
            "last_swipe >= since AND first_swipe <= until"
        )

        card_window = Window.partitionBy("card_no").orderBy(
            "first_swipe", "first_visit_id"
        )
        prev_end = F.max("last_swipe").over(
            card_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        partials = nearby.select(*incoming.columns, lit(True).alias("stored")).union(
            incoming.select("*", lit(False))
        )
        partials = partials.withColumn("starts", col("first_swipe") > prev_end + gap)
        partials = materialize(
            partials.withColumn("stay", count_if("starts").over(card_window))
        )
        sessions = _merge_partial_sessions(partials)
        # If a stored session now starts earlier, write a tombstone (zero swipes) to hide the row under its old key.
        superseded = (
            partials.filter("stored")
            .select(incoming.columns)
            .join(sessions, list(self._table.key), "left_anti")
        )
        return materialize(
            sessions.unionByName(superseded.withColumn("swipes", lit(0)))
        )


def _explode_days_spanned(margin_seconds: int = 0) -> Column:
    margin = times.seconds(margin_seconds)
    first = col("first_swipe")
    last = col("last_swipe")
    bounds = coalesce(times.null_if_out_of_range(first - margin), first), coalesce(
        times.null_if_out_of_range(last + margin), last
    )
    epoch_days = sequence(*(unix_date(bound.cast("date")) for bound in bounds))
    return explode(transform(epoch_days, date_from_unix_date))


def _merge_partial_sessions(partials: DataFrame) -> DataFrame:
    return (
        partials.groupBy("card_no", "stay")
        .agg(
            F.min("first_swipe").alias("first_swipe"),
            F.max("last_swipe").alias("last_swipe"),
            F.sum("swipes").alias("swipes"),
            F.min("first_visit_id").alias("first_visit_id"),
        )
        .drop("stay")
    )
