"""Range joins and aggregations over the visits within a time band of each entry.

All functions take entries with ``entry_datetime`` and visits with ``visit_datetime``. ``by`` names additional
equi-join keys, which must be present on both sides.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    asc,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    inline,
    lag,
    least,
    length,
    lit,
    sequence,
    stack,
    struct,
    when,
    zeroifnull,
)

from swipelink.config import DEFAULT_RULE, Band
from swipelink.functions import times
from swipelink.operators.joins import BlockJoin
from swipelink.operators.ranking import running_total
from swipelink.workspace import materialize

# The visit time column, followed by its lower and upper bound columns, which :func:`band_blocks` derives.
BAND_RANGE_COLUMNS = ("visit_datetime", "_earliest", "_latest")
BAND_COLUMNS = ("_slot",)
SECONDS_PER_DAY = 24 * 3600


def gap_micros(
    entry_time: str = "entry_datetime", visit_time: str = "visit_datetime"
) -> Column:
    """Return a pair's visit time minus its entry time, in microseconds."""
    return times.micros_between(col(entry_time), col(visit_time))


def abs_time_gap() -> Column:
    """Return the absolute interval between a pair's entry and visit times."""
    return F.abs(col("visit_datetime") - col("entry_datetime"))


def block_by_day(entries: DataFrame, visits: DataFrame) -> DataFrame:
    """Filter visits to the days that have entries. Distinct calendar days are few enough to broadcast."""
    days = entries.select(col("entry_day").alias("visit_day")).distinct()
    return visits.join(broadcast(days), "visit_day", "left_semi").select(visits.columns)


def time_band_join(
    entries: DataFrame,
    visits: DataFrame,
    band: Band = DEFAULT_RULE.band,
    by: Sequence[str] = (),
    with_gap: bool = False,
    few_copies: bool = False,
) -> DataFrame:
    """Join each entry to every visit in its band.

    Args:
        with_gap: Add ``gap_micros``, which is cheaper to compute here than after the join.
        few_copies: Limit replication so that shuffle size stays linear in the row count. This skews the output across
            tasks, so use it when the pairs are passed straight downstream rather than sorted or grouped.
    """
    return pairs_in_band(
        band_blocks(entries, visits, band, by, few_copies=few_copies), with_gap
    )


def pairs_in_band(blocks: BlockJoin, with_gap: bool = False) -> DataFrame:
    """Run the range join on the result of :func:`band_blocks`."""
    visit_time, earliest, latest = map(col, BAND_RANGE_COLUMNS)
    if not with_gap:
        return blocks.join(visit_time.between(earliest, latest)).drop(*BAND_COLUMNS)
    # Spark subtracts timestamps through calendar objects but intervals as integers, so each row is converted once.
    epoch = times.timestamp_literal("1970-01-01")
    entry_times = {
        "_entered": col("entry_datetime") - epoch,
        "_from": earliest - epoch,
        "_to": latest - epoch,
    }
    pairs = blocks.join(
        col("_swiped").between(col("_from"), col("_to")),
        entry_times,
        {"_swiped": visit_time - epoch},
    )
    return pairs.select(
        *blocks.columns, gap_micros("_entered", "_swiped").alias("gap_micros")
    ).drop(*BAND_COLUMNS)


def band_blocks(
    entries: DataFrame,
    visits: DataFrame,
    band: Band,
    by: Sequence[str] = (),
    scale: int = 1,
    narrower: Sequence[Band] = (),
    copy_visits: bool = False,
    few_copies: bool = False,
) -> BlockJoin:
    """Convert the range condition to equi-join keys, using time buckets of ``scale`` times ``band.seconds``.

    Each entry is replicated to the at most three buckets that its band overlaps, while each visit stays in its own,
    so no pair is generated twice. Skewed buckets are split into tiles.

    Args:
        narrower: Bands within ``band`` whose bounds are also derived, with names from :func:`in_narrower_band`.
        copy_visits: Replicate the visits instead, so that an entry's bucket contains its whole band.
        few_copies: Widen buckets so that a band overlaps at most two, and let tiles grow with the data volume.
    """
    bucket_seconds = band.seconds * (max(scale, 2) if few_copies else scale)

    def assign_buckets(df: DataFrame, time_col: str, replicate: bool) -> DataFrame:
        if not replicate:
            return df.withColumn(
                "_slot", times.time_bucket_index(col(time_col), bucket_seconds)
            )
        first, last = (
            times.time_bucket_index(bound, bucket_seconds)
            for bound in band_ends(band, time_col)
        )
        return df.withColumn("_slot", explode(sequence(first, last)))

    left = assign_buckets(entries, "entry_datetime", replicate=not copy_visits)
    right = assign_buckets(visits, "visit_datetime", replicate=copy_visits)
    bounds = dict(zip(BAND_RANGE_COLUMNS[1:], band_ends(band)))
    for inner_band in narrower:
        bounds.update(zip(in_narrower_band(inner_band)[1:], band_ends(inner_band)))
    return BlockJoin(left, right, ["_slot", *by], scale, bounds, widen=few_copies)


def in_narrower_band(band: Band) -> tuple[str, str, str]:
    """Return the equivalent of :data:`BAND_RANGE_COLUMNS` for one of the narrower bands of :func:`band_blocks`."""
    return "visit_datetime", f"_earliest_{band.minutes}", f"_latest_{band.minutes}"


def band_ends(band: Band, time_col: str = "entry_datetime") -> tuple[Column, Column]:
    """Return the inclusive lower and upper bounds of the band around ``time_col``."""
    time = col(time_col)
    tolerance = times.seconds(band.seconds)
    if not band.same_day:
        return time - tolerance, time + tolerance
    midnight = times.start_of_day(time)
    return greatest(time - tolerance, midnight), least(
        time + tolerance,
        midnight + times.micros_interval(SECONDS_PER_DAY * 1_000_000 - 1),
    )


def count_in_band(
    entries: DataFrame,
    visits: DataFrame,
    band: Band = DEFAULT_RULE.band,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count the ``entries``, and the ``candidates`` per entry, for each distinct entry time and ``by`` key.

    No pairs are generated: for each day that a band overlaps, its count is the cumulative visit count at its end
    minus the cumulative count just before its start.
    """

    def to_epoch_micros(time: Column) -> Column:
        return times.micros_between(times.timestamp_literal("1970-01-01"), time)

    def to_day_index(time: Column) -> Column:
        return times.time_bucket_index(time, SECONDS_PER_DAY)

    earliest, latest = band_ends(band)
    signed_bounds = stack(
        lit(2), lit(-1), to_epoch_micros(earliest) - 1, lit(1), to_epoch_micros(latest)
    ).alias("sign", "at")
    entry_counts = entries.groupBy(*by, "entry_datetime").agg(
        count("*").alias("entries")
    )
    bounds = entry_counts.withColumn(
        "day", explode(sequence(to_day_index(earliest), to_day_index(latest)))
    ).select("*", signed_bounds)
    visit_time = col("visit_datetime")
    visit_counts = visits.groupBy(
        *by,
        to_day_index(visit_time).alias("day"),
        to_epoch_micros(visit_time).alias("at"),
    ).count()

    events = materialize(bounds.unionByName(visit_counts, allowMissingColumns=True))
    totals = running_total(
        events, [*by, "day"], "at", zeroifnull("count"), into="so_far"
    ).dropna(subset="sign")
    return totals.groupBy(entry_counts.columns).agg(
        expr("sum(sign * so_far)").alias("candidates")
    )


def count_lower_in_band(
    entries: DataFrame, visits: DataFrame, band: Band, by: Sequence[str] = ()
) -> DataFrame:
    """Count each entry's in-band visits with ``visit_id`` below its ``entry_id``, as ``lower``. Zeros are omitted.

    No pairs are generated. Each half of a band, as in :func:`join_first_in_band`, covers the first p visits of a
    bucket. The set bits of p split that prefix into aligned ranges, as in a Fenwick tree, and a running count by id
    finds the lower ids in each range. A bucket of n rows therefore costs O(n log n). Counts are summed for an entry
    that appears with several ``by`` keys.
    """
    rows = entries.select(*by, "entry_id", "entry_datetime", lit(1))
    rows = rows.union(visits.select(*by, "visit_id", "visit_datetime", lit(0))).toDF(
        *by, "id", "time", "asks"
    )
    boundary = col("time") + times.seconds(col("asks") * col("side") * band.seconds)
    is_visit = 1 - col("asks")
    day_key = [col("time").cast("date")] if band.same_day else []
    rows = rows.withColumn("side", explode(lit([-1, 1]))).select(
        "id",
        "asks",
        struct(
            "side", times.time_bucket_index(boundary, 2 * band.seconds), *day_key, *by
        ).alias("half"),
        (
            col("side")
            * times.micros_between(times.timestamp_literal("1970-01-01"), boundary)
        ).alias("at"),
    )
    half_window = Window.partitionBy("half")
    visits_before = F.sum(is_visit).over(
        half_window.orderBy("at", "asks", "id").rowsBetween(
            Window.unboundedPreceding, -1
        )
    )
    rows = rows.withColumns(
        {"place": zeroifnull(visits_before), "size": F.sum(is_visit).over(half_window)}
    ).filter("size > 0")
    bits = rows.withColumn("bit", explode(sequence(lit(0), length(F.bin("size")) - 1)))
    range_window = Window.partitionBy(
        "half", "bit", expr("shiftright(place, bit + 1)")
    ).orderBy("id", desc("asks"))
    with_counts = bits.filter("getbit(place, bit) = asks").withColumn(
        "lower", F.sum(is_visit).over(range_window)
    )
    partial_counts = with_counts.filter("asks = 1 AND lower > 0")
    return partial_counts.groupBy(col("id").alias("entry_id")).agg(
        F.sum("lower").alias("lower")
    )


def join_first_in_band(
    entries: DataFrame,
    visits: DataFrame,
    order_by: Sequence[str],
    band: Band = DEFAULT_RULE.band,
    by: Sequence[str] = (),
) -> DataFrame:
    """Left-join each entry to the visit in its band that sorts first by ``order_by``; nulls if there is none.

    No pairs are generated. With buckets exactly as wide as a full band, every band is a suffix of one bucket plus a
    prefix of the next (van Herk, 1992), so two running minima cover it. Each bucket and ``by`` key sorts in one task.
    """
    top_visits = _top_n_per_half_band(entries, visits, order_by, band, by, places=1)
    return top_visits.withColumn("_first", array_min("_leaders")).select(
        *entries.columns, "_first.*"
    )


def join_top_candidates_in_band(
    entries: DataFrame,
    visits: DataFrame,
    order_by: Sequence[str],
    band: Band,
    by: Sequence[str] = (),
    places: int = 1,
    unlike: str | None = None,
) -> DataFrame:
    """Join each entry to at most ``2 * places`` visits in its band, including the first ``places`` by ``order_by``.

    Args:
        unlike: Only for ``places=2``. The second rank goes to the lowest-sorting visit that differs from the first
            in this column.
    """
    top_visits = _top_n_per_half_band(
        entries, visits, order_by, band, by, places, unlike
    )
    return top_visits.select(*entries.columns, inline(array_compact("_leaders")))


def _top_n_per_half_band(
    entries: DataFrame,
    visits: DataFrame,
    order_by: Sequence[str],
    band: Band,
    by: Sequence[str],
    places: int,
    unlike: str | None = None,
) -> DataFrame:
    visit = struct(
        *order_by, *(name for name in visits.columns if name not in (*order_by, *by))
    )
    rows = entries.unionByName(
        visits.select(*by, "visit_datetime", visit.alias("_visit")),
        allowMissingColumns=True,
    )
    day_key = (
        [coalesce("entry_datetime", "visit_datetime").cast("date")]
        if band.same_day
        else []
    )
    min_cols = []
    for offset_seconds, direction in ((-band.seconds, desc), (band.seconds, asc)):
        boundary = coalesce(
            "visit_datetime", col("entry_datetime") + times.seconds(offset_seconds)
        )
        half_key = struct(times.time_bucket_index(boundary, 2 * band.seconds), *day_key)
        rows = rows.withColumns(
            {"_edge": boundary, "_half": half_key, "_contender": col("_visit")}
        )
        window = Window.partitionBy("_half", *by).orderBy(
            direction("_edge"), asc_nulls_last("_visit")
        )
        for _ in range(places):
            min_col = f"_leader{len(min_cols)}"
            min_cols.append(min_col)
            rows = rows.withColumn(
                min_col,
                F.min("_contender").over(
                    window.rowsBetween(Window.unboundedPreceding, 0)
                ),
            )
            # The greater of each visit and the previous running minimum becomes a candidate for the next rank.
            prev_min = lag(min_col).over(window)
            current = col("_contender")
            eligible = (
                prev_min[unlike] != current[unlike]
                if unlike
                else prev_min.isNotNull() & current.isNotNull()
            )
            rows = rows.withColumn(
                "_contender", when(eligible, greatest(prev_min, current))
            )
    return rows.dropna(subset="entry_datetime").select(
        *entries.columns, array(*min_cols).alias("_leaders")
    )


def join_nearest_in_band(
    entries: DataFrame, visits: DataFrame, band: Band, by: Sequence[str] = ()
) -> DataFrame:
    """Join each entry to the visit in its band that is nearest in time, breaking ties by lowest ``visit_id``.

    This is an as-of join in both directions: only the last visit before and the first after an entry are
    compared. Visits must be unique per timestamp and ``by`` key.
    """
    bucket = times.time_bucket_index(col("_time"), band.seconds)
    visit = struct(
        "visit_id", *(name for name in visits.columns if name not in ("visit_id", *by))
    )
    entry_rows = entries.withColumn("_time", col("entry_datetime")).withColumn(
        "_slot", bucket
    )
    visit_rows = visits.select(
        *by, col("visit_datetime").alias("_time"), visit.alias("_visit")
    )
    visit_rows = visit_rows.withColumn(
        "_slot", explode(sequence(bucket - 1, bucket + 1))
    )
    window = Window.partitionBy(
        "_slot", *by, *([col("_time").cast("date")] if band.same_day else [])
    )

    def find_adjacent_visit(direction: Callable[[str], Column]) -> Column:
        adjacent = F.last("_visit", ignorenulls=True).over(
            window.orderBy(direction("_time"))
        )
        gap = F.abs(adjacent["visit_datetime"] - col("entry_datetime"))
        return when(
            gap <= times.seconds(band.seconds),
            struct(gap.alias("apart"), adjacent.alias("visit")),
        )

    rows = entry_rows.unionByName(visit_rows, allowMissingColumns=True)
    nearest = rows.withColumn(
        "_nearest", least(find_adjacent_visit(asc), find_adjacent_visit(desc))["visit"]
    )
    return nearest.filter(col("_nearest").isNotNull()).select(
        *entries.columns, "_nearest.*"
    )
