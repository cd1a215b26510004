"""Maximum-weight matching using the auction algorithm, for graphs too large for a single task.

Competing bidders are close in time, so bidders are partitioned by time into bounded blocks and most conflicts are
resolved within a task. After each round, the highest bid per item is kept and the block boundaries shift. Blocks do
not see each other's bids, which is safe because prices only increase (Bertsekas and Castañon, "Parallel synchronous
and asynchronous implementations of the auction algorithm", 1991).
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, pmod, shiftleft, struct, xxhash64

from swipelink.functions.pairing import UNASSIGNED
from swipelink.functions.times import time_bucket_index
from swipelink.operators.joins import lookup_join
from swipelink.operators.ranking import running_total
from swipelink.shipping import register_pickle_by_value
from swipelink.workspace import materialize, materialize_to_parquet

register_pickle_by_value(__name__)

FIRST_INCREMENT = 10.0
INCREMENT_DIVISOR = 10.0
TOLERANCE = 1e-6
# Maximum number of bidder-item edges per block, excluding those of its first bidder.
BLOCK_OFFERS = 1_000_000
# Boundaries shift by this fraction of a block each round. The golden ratio ensures they never repeat.
_BOUNDARY_SHIFT_STEP = (5**0.5 - 1) / 2


def auction(pairs: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Return the subset of ``pairs`` that maximizes total ``score`` without reusing an ``entry_id`` or ``visit_id``.

    The algorithm needs an item (``lot``) for every bidder, so the graph is made symmetric: entries bid for visits,
    visits bid for entries, and each has a zero-gain self-loop. Epsilon scaling reruns the auction from the previous
    prices with decreasing bid increments, until the increment summed over all bidders is within ``tolerance``, which
    bounds the error in the total score. ``entry_datetime`` is only used to assign bidders to blocks.
    """
    pairs = materialize(
        pairs.selectExpr(
            "*", "concat('e', entry_id) AS entry", "concat('v', visit_id) AS visit"
        )
    )
    stack_expr = "stack(4, entry, visit, score, visit, entry, score, entry, entry, 0d, visit, visit, 0d)"
    edges = pairs.selectExpr(f"{stack_expr} AS (bidder, lot, gain)", "entry_datetime")
    edges = materialize(
        edges.groupBy("bidder", "lot", "gain").agg(
            F.min("entry_datetime").alias("time")
        )
    )
    bidders = materialize_to_parquet(_order_bidders_by_time(edges))
    edges = materialize_to_parquet(lookup_join(edges.drop("time"), bidders, ["bidder"]))
    items = bidders.selectExpr("bidder AS lot", "0d AS price")

    increment = FIRST_INCREMENT
    target_increment = tolerance / max(bidders.count(), 1)
    shifts = count(0.0, _BOUNDARY_SHIFT_STEP)
    while True:
        items = items.withColumn("owner", lit(None).cast("string"))
        while not items.filter("owner IS NULL").isEmpty():
            items = materialize_to_parquet(
                _run_bidding_round(bidders, edges, items, increment, next(shifts))
            )
        if increment <= target_increment:
            assignments = items.selectExpr("owner AS entry", "lot AS visit")
            return pairs.join(assignments, ["entry", "visit"]).drop("entry", "visit")
        increment /= INCREMENT_DIVISOR


def _order_bidders_by_time(edges: DataFrame) -> DataFrame:
    """Return each ``bidder``, its ``day``, and that day's running edge count in time order as ``place``."""
    bidders = edges.groupBy("bidder").agg(
        F.min("time").alias("time"), F.count("*").alias("offers")
    )
    # Break ties within a second by hash, so that a burst of bidders can still be split across blocks.
    sort_key = shiftleft(time_bucket_index(col("time"), 1), 24) + pmod(
        xxhash64("bidder"), 1 << 24
    )
    keyed_bidders = bidders.withColumns(
        {"day": col("time").cast("date"), "turn": sort_key}
    )
    return running_total(keyed_bidders, ["day"], "turn", "offers", into="place").select(
        "bidder", "day", "place"
    )


def _run_bidding_round(
    bidders: DataFrame,
    edges: DataFrame,
    items: DataFrame,
    increment: float,
    shift: float,
) -> DataFrame:
    """Run one bidding round over the blocks that have unassigned bidders and return the updated items."""
    block = struct(
        "day", floor(col("place") / BLOCK_OFFERS + shift).alias("number")
    ).alias("block")
    unassigned = bidders.join(
        items.selectExpr("owner AS bidder"), "bidder", "left_anti"
    )
    active_edges = edges.select("bidder", "lot", "gain", block).join(
        unassigned.select(block).distinct(), "block"
    )
    parallelism = items.sparkSession.sparkContext.defaultParallelism
    blocks = (
        lookup_join(active_edges, items, ["lot"])
        .repartition(parallelism, "block")
        .groupBy("block")
    )
    bids = blocks.applyInArrow(
        lambda block_edges: _bid_within_block(block_edges, increment),
        "lot string, price double, owner string",
    )
    highest_bids = (
        items.union(bids)
        .groupBy("lot")
        .agg(F.max(struct("price", "owner")).alias("bid"))
    )
    return highest_bids.select("lot", "bid.*")


def _bid_within_block(edges: pa.Table, increment: float) -> pa.Table:
    """Run the auction within one block and return the item assigned to each bidder.

    An unassigned bidder raises the price of its best item by the margin over its second best, plus ``increment``.
    """
    edges = edges.sort_by([("bidder", "ascending"), ("lot", "ascending")])
    bidders = edges["bidder"].unique()
    items = edges["lot"].unique()
    starts = np.append(pc.index_in(bidders, edges["bidder"]), len(edges))
    item_indices = pc.index_in(edges["lot"], items).to_numpy()
    gains = edges["gain"].to_numpy()
    initial_state = edges.take(pc.index_in(items, edges["lot"]))
    prices = initial_state["price"].to_numpy().copy()
    owners = (
        pc.index_in(initial_state["owner"], bidders)
        .fill_null(UNASSIGNED)
        .to_numpy()
        .copy()
    )

    for bidder in np.setdiff1d(np.arange(len(bidders)), owners):
        while bidder != UNASSIGNED:
            bidder_slice = slice(starts[bidder], starts[bidder + 1])
            net_values = gains[bidder_slice] - prices[item_indices[bidder_slice]]
            second_best, best = net_values.argpartition(-2)[-2:]
            item = item_indices[bidder_slice][best]
            prices[item] += max(
                net_values[best] - net_values[second_best] + increment,
                np.spacing(prices[item]),
            )
            owners[item], bidder = bidder, owners[item]
    assigned = np.flatnonzero(owners != UNASSIGNED)
    return pa.table(
        {
            "lot": items.take(assigned),
            "price": prices[assigned],
            "owner": bidders.take(owners[assigned]),
        }
    )
