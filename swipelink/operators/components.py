"""Connected components of an undirected graph, with no limit on path length."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, explode, lit, min_by, xxhash64

from swipelink.operators.joins import lookup_join
from swipelink.workspace import materialize, materialize_to_parquet

# Switch to single-task union-find once contraction leaves at most this many edges.
FINISHING_LINKS = 200_000


def label_components(nodes: DataFrame, column: str, edges: DataFrame) -> DataFrame:
    """Add a ``component`` label to the nodes in ``column``, given edges with endpoints ``a`` and ``b``.

    The label is an arbitrary node of the connected component.
    """
    labels = _contract_graph(materialize(edges.select("a", "b")), step=0).toDF(
        column, "component"
    )
    return lookup_join(nodes, labels, [column], "left").withColumn(
        "component", coalesce("component", column)
    )


def _contract_graph(edges: DataFrame, step: int) -> DataFrame:
    """Map each ``node`` that has an edge to its component's ``leader`` by recursive contraction.

    Each node is assigned to the node with the lowest hash among itself and its neighbours. The edges between the
    resulting groups form the next, smaller graph. Reseeding the hash removes a constant fraction of the nodes per
    step, so even a long path takes O(log n) steps (Łącki, Mirrokni and Włodarczyk, "Connected components
    at scale via local contractions", 2018). The neighbours of a high-degree node are aggregated, never collected.
    """
    endpoints = explode(array("a", "b"))
    neighbours = edges.withColumn("node", endpoints).withColumn("near", endpoints)
    leaders = materialize(
        neighbours.groupBy("node").agg(
            min_by("near", xxhash64("near", lit(step))).alias("leader")
        )
    )
    for endpoint in "ab":
        edges = lookup_join(
            edges, leaders.toDF(endpoint, f"leader_{endpoint}"), [endpoint]
        )
    cross_edges = edges.where("leader_a != leader_b")
    contracted_edges = materialize(
        cross_edges.selectExpr(
            "least(leader_a, leader_b) a", "greatest(leader_a, leader_b) b"
        ).distinct()
    )

    edge_count = contracted_edges.count()
    if not edge_count:
        return leaders
    if edge_count <= FINISHING_LINKS:
        roots = _run_local_union_find(contracted_edges)
    else:
        roots = materialize(
            _contract_graph(materialize_to_parquet(contracted_edges), step + 1)
        )
    joined = lookup_join(leaders, roots.toDF("leader", "top"), ["leader"], "left")
    return joined.select("node", coalesce("top", "leader").alias("leader"))


def _run_local_union_find(edges: DataFrame) -> DataFrame:
    def union_find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parents: dict = {}

        def find_root(node):
            while (parent := parents.setdefault(node, node)) != node:
                parents[node] = parents[parent]
                node = parents[node]
            return node

        for batch in batches:
            for a, b in zip(batch["a"].tolist(), batch["b"].tolist()):
                parents[find_root(a)] = find_root(b)
        yield pd.DataFrame(
            [(node, find_root(node)) for node in list(parents)], columns=["a", "b"]
        )

    return edges.coalesce(1).mapInPandas(union_find, edges.schema)
