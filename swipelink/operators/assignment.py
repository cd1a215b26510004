"""One-to-one matching: each entry and each visit is matched at most once.

Entries only affect each other if they are connected through candidate pairs, so the problem splits into independent
partitions: by day, and by connected component within large days. Each partition's row count determines how it is
solved. Small ones run in a single task; large ones use iterative distributed joins, which is slow but lossless.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    lit,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from swipelink.config import DEFAULT_RULE, Band, MatchRule
from swipelink.functions import times
from swipelink.functions.pairing import (
    UNASSIGNED,
    CandidateRanges,
    best_first,
    best_total,
)
from swipelink.operators.auction import auction
from swipelink.operators.components import label_components
from swipelink.operators.filters import filter_matchable, filter_score
from swipelink.operators.joins import lookup_join
from swipelink.operators.matching import (
    ENTRY_MATCH_COLUMNS,
    VISIT_MATCH_COLUMNS,
    find_candidate_names,
)
from swipelink.operators.rivals import (
    PAIR_COLUMNS,
    CandidateGraph,
    partition_by_component,
    expand_edges_to_pairs,
    build_daily_candidate_graph,
    extract_mutual_best_pairs,
    extract_forced_pairs,
)
from swipelink.operators.time_band import band_ends, join_first_in_band
from swipelink.shipping import register_pickle_by_value
from swipelink.workspace import materialize, materialize_all

register_pickle_by_value(__name__)

# Limits on interval and visit rows combined. Larger days are split; larger components use the distributed solver.
DAY_ROWS = 200_000
COMPONENT_ROWS = 3_000_000
# Target batch size. Partitions under a tenth of this size are batched together.
BATCH_ROWS = 10_000
BATCHES_PER_TASK = 8
# Number of distributed greedy matching iterations before the remaining graph is split into components again.
STEPS_BETWEEN_SPLITS = 4


class CandidateIntervals(NamedTuple):
    """Candidate pairs encoded as time intervals, so a common name needs one row per entry and visit, not per pair.

    Attributes:
        wishes: Entry intervals. Within a ``part``, ``entry_id`` can match any visit with ``visit_key`` between
            ``earliest`` and ``latest``, with the given ``score``.
        offers: Visits, with columns ``part``, ``visit_id``, ``visit_key`` and ``visit_datetime``.
    """

    wishes: DataFrame
    offers: DataFrame


def match_one_to_one(
    entries: DataFrame, visits: DataFrame, rule: MatchRule = DEFAULT_RULE
) -> DataFrame:
    """Match greedily by descending score, breaking ties by lowest entry id, then lowest visit id."""
    matches = _assign(
        _build_daily_candidates(entries, visits, rule),
        rule,
        best_first,
        _solve_greedy_distributed,
    )
    return matches.join(visits.select("visit_id", "card_no"), "visit_id").select(
        *matches.columns, "card_no"
    )


def optimal_assignment(
    entries: DataFrame, visits: DataFrame, rule: MatchRule = DEFAULT_RULE
) -> DataFrame:
    """Find the matching that maximizes each day's total score to within 1e-6, reported per row as ``day_total``.

    Returns one row per entry that has a candidate pair; ``visit_id`` and ``score`` are null if it is unmatched.
    Tie-breaking between equally good matchings is unspecified.
    """
    choices = _build_daily_candidates(entries, visits, rule)
    entry_times = choices.wishes.select("entry_id", "entry_datetime").distinct()
    matches = _assign(
        choices,
        rule,
        best_total,
        partial(_solve_optimal_distributed, entry_times=entry_times),
    )
    candidate_entries = choices.wishes.selectExpr(
        "entry_id", "part AS entry_day"
    ).distinct()
    assignments = materialize(candidate_entries.join(matches, "entry_id", "left"))
    # Safe to broadcast: there is only one row per day.
    daily_totals = broadcast(
        assignments.groupBy("entry_day").agg(F.sum("score").alias("day_total"))
    )
    return assignments.join(daily_totals, "entry_day").select(
        *assignments.columns, "day_total"
    )


def _build_daily_candidates(
    entries: DataFrame, visits: DataFrame, rule: MatchRule
) -> CandidateIntervals:
    rule.band.require_same_day("one-to-one matching")
    entries_df = filter_matchable(entries).select("entry_id", *ENTRY_MATCH_COLUMNS)
    visits_df = visits.select("visit_id", *VISIT_MATCH_COLUMNS)
    entries_df, visits_df = materialize_all(entries_df, visits_df)
    names = filter_score(
        find_candidate_names(entries_df, visits_df, rule), rule.threshold
    )
    in_band = (
        join_first_in_band(names, visits_df, ["visit_id"], rule.band, ["visit_key"])
        .dropna()
        .select(names.columns)
    )
    bounds = dict(zip(("earliest", "latest"), band_ends(rule.band)))
    intervals = materialize(
        in_band.withColumns({**bounds, "part": col("entry_datetime").cast("date")})
    )
    return CandidateIntervals(
        intervals, visits_df.withColumn("part", col("visit_datetime").cast("date"))
    )


def _assign(
    choices: CandidateIntervals,
    rule: MatchRule,
    solve: Callable,
    solve_distributed: Callable,
) -> DataFrame:
    day_matches, large_days = _solve_small_partitions(choices, solve, DAY_ROWS)
    if large_days is None:
        return day_matches
    by_component = _split_days_into_components(
        CandidateIntervals(*_filter_to_partitions(choices, large_days)), rule.band
    )
    component_matches, large_components = _solve_small_partitions(
        by_component, solve, COMPONENT_ROWS
    )
    if large_components is None:
        return day_matches.union(component_matches)
    intervals, visits = _filter_to_partitions(by_component, large_components)
    graph = build_daily_candidate_graph(
        intervals.select("entry_id", *ENTRY_MATCH_COLUMNS).distinct(), visits, rule
    )
    return day_matches.union(component_matches).union(solve_distributed(graph))


def _split_days_into_components(
    choices: CandidateIntervals, band: Band
) -> CandidateIntervals:
    """Partition by connected component, linking entries that share a visit name and a time bucket one band wide."""

    def bucket_key(time_col: str) -> Column:
        return xxhash64(
            "part",
            "visit_key",
            times.time_bucket_index(col(time_col), 2 * band.seconds),
        )

    spanned_buckets = explode(array(bucket_key("earliest"), bucket_key("latest")))
    edges = choices.wishes.select(
        xxhash64("entry_id").alias("a"), spanned_buckets.alias("b")
    )
    components = materialize(
        label_components(edges.select("b").distinct(), "b", edges)
    ).toDF("slot", "part")
    intervals = choices.wishes.withColumn("slot", bucket_key("earliest"))
    visits = choices.offers
    dfs = intervals, visits.withColumn("slot", bucket_key("visit_datetime"))
    return CandidateIntervals(
        *materialize_all(
            *(
                lookup_join(df.drop("part"), components, ["slot"]).drop("slot")
                for df in dfs
            )
        )
    )


def _filter_to_partitions(
    dfs: tuple[DataFrame, DataFrame], partitions: DataFrame
) -> list[DataFrame]:
    return materialize_all(*(lookup_join(df, partitions, ["part"]) for df in dfs))


def _solve_small_partitions(
    choices: CandidateIntervals, solve: Callable, max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the matches for partitions of at most ``max_rows`` rows, and the keys of any larger ones (or None)."""
    sizes = materialize(
        choices.wishes.select("part")
        .union(choices.offers.select("part"))
        .groupBy("part")
        .count()
    )
    size = col("count")
    total_rows, largest_size = sizes.agg(
        zeroifnull(F.sum(size)), zeroifnull(F.max(size))
    ).first()
    parallelism = sizes.sparkSession.sparkContext.defaultParallelism
    num_batches = max(total_rows // BATCH_ROWS, BATCHES_PER_TASK * parallelism)
    batch_id = when(
        size < BATCH_ROWS // 10, pmod(xxhash64("part"), lit(num_batches))
    ).otherwise(xxhash64("part"))

    def group_by_batch(df: DataFrame) -> GroupedData:
        batched = lookup_join(df, sizes.filter(size <= max_rows), ["part"]).withColumn(
            "parcel", batch_id
        )
        projected = batched.drop("part", "count", *ENTRY_MATCH_COLUMNS)
        return projected.repartition(num_batches // BATCHES_PER_TASK, "parcel").groupBy(
            "parcel"
        )

    cogrouped = group_by_batch(choices.wishes).cogroup(group_by_batch(choices.offers))
    pair_schema = "entry_id long, visit_id long, score double"
    matches = cogrouped.applyInArrow(
        lambda wishes, offers: _solve_batch(wishes, offers, solve), pair_schema
    )
    return matches, (
        sizes.filter(size > max_rows).select("part")
        if largest_size > max_rows
        else None
    )


def _solve_batch(wishes: pa.Table, offers: pa.Table, solve: Callable) -> pa.Table:
    wishes = wishes.sort_by([("entry_id", "ascending"), ("visit_key", "ascending")])
    offers = offers.sort_by(
        [(name, "ascending") for name in ("visit_key", "visit_datetime", "visit_id")]
    )
    visit_keys = offers["visit_key"].unique()
    timestamps = np.sort(offers["visit_datetime"].to_numpy())

    def encode_sort_keys(
        table: pa.Table, time_col: str, side: str = "left"
    ) -> np.ndarray:
        key_codes = (
            pc.index_in(table["visit_key"], visit_keys).to_numpy().astype(np.int64)
        )
        return key_codes * (len(timestamps) + 1) + np.searchsorted(
            timestamps, table[time_col].to_numpy(), side
        )

    bounds = encode_sort_keys(wishes, "earliest"), encode_sort_keys(
        wishes, "latest", "right"
    )
    starts, stops = np.searchsorted(encode_sort_keys(offers, "visit_datetime"), bounds)
    entry_ids, scores, visit_ids = map(
        np.asarray, (wishes["entry_id"], wishes["score"], offers["visit_id"])
    )
    assignments = solve(
        CandidateRanges(
            np.unique(entry_ids, return_inverse=True)[1], starts, stops, scores
        ),
        visit_ids,
    )
    matched = assignments != UNASSIGNED
    return pa.table(
        [
            entry_ids[assignments[matched]],
            visit_ids[matched],
            scores[assignments[matched]],
        ],
        PAIR_COLUMNS,
    )


def _solve_small_components(
    rivals: CandidateGraph, solve: Callable
) -> tuple[DataFrame, CandidateGraph | None]:
    edges, members = rivals = partition_by_component(rivals)
    # Members of a node are interchangeable, so use the node id as the visit key and ignore time.
    intervals = lookup_join(
        members.selectExpr("node AS a", "id AS entry_id"), edges, ["a"]
    ).selectExpr(
        "part", "entry_id", "b AS visit_key", "0 AS earliest", "0 AS latest", "score"
    )
    visits = members.filter(col("node").startswith("v")).selectExpr(
        "part", "id AS visit_id", "node AS visit_key", "0 AS visit_datetime"
    )
    matches, large_components = _solve_small_partitions(
        CandidateIntervals(intervals, visits), solve, COMPONENT_ROWS
    )
    return matches, (
        None
        if large_components is None
        else CandidateGraph(*_filter_to_partitions(rivals, large_components))
    )


def _solve_greedy_distributed(rivals: CandidateGraph | None) -> DataFrame:
    """Extract mutual best pairs until the remaining graph splits into components that fit in a single task."""
    match_dfs = []
    while rivals is not None:
        for _ in range(STEPS_BETWEEN_SPLITS):
            mutual_best_pairs, rivals = extract_mutual_best_pairs(rivals)
            match_dfs.append(mutual_best_pairs)
        component_matches, rivals = _solve_small_components(rivals, best_first)
        match_dfs = [
            materialize(
                reduce(DataFrame.union, [*match_dfs, component_matches]).hint(
                    "rebalance"
                )
            )
        ]
    return match_dfs[0]


def _solve_optimal_distributed(
    rivals: CandidateGraph, entry_times: DataFrame
) -> DataFrame:
    """Match groups of duplicates first, then run the auction algorithm on components still too large for one task."""
    forced_pairs, remaining_graph = extract_forced_pairs(rivals)
    component_matches, large_components = _solve_small_components(
        remaining_graph, best_total
    )
    matches = forced_pairs.union(component_matches)
    if large_components is None:
        return matches
    timestamped_pairs = lookup_join(
        expand_edges_to_pairs(*large_components).select(*PAIR_COLUMNS),
        entry_times,
        ["entry_id"],
    )
    return matches.union(auction(timestamped_pairs).select(*PAIR_COLUMNS))
