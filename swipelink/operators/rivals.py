"""Build the candidate-pair graph for groups too large for one task, and reduce it with distributed joins."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    desc,
    explode,
    expr,
    lead,
    lit,
    struct,
    when,
)

from swipelink.config import MatchRule
from swipelink.operators.components import label_components
from swipelink.operators.filters import filter_score
from swipelink.operators.joins import lookup_join
from swipelink.operators.matching import (
    ENTRY_MATCH_COLUMNS,
    VISIT_MATCH_COLUMNS,
    find_scored_pairs,
)
from swipelink.operators.ranking import running_total, top_n_per_group
from swipelink.workspace import materialize, materialize_all, materialize_to_parquet

PAIR_COLUMNS = ("entry_id", "visit_id", "score")


class CandidateGraph(NamedTuple):
    """Bipartite graph of candidate pairs. Duplicate rows share one node so that they do not multiply the edges.

    Attributes:
        edges: Partition key ``part``, entry node ``a``, visit node ``b`` and ``score``. No edge crosses partitions.
        members: ``part``, ``node`` and the ``id`` of each row that belongs to the node.
    """

    edges: DataFrame
    members: DataFrame


def build_daily_candidate_graph(
    entries: DataFrame, visits: DataFrame, rule: MatchRule
) -> CandidateGraph:
    """Build the candidate graph of matchable entries and visits, partitioned by day."""
    rule.band.require_same_day("one-to-one matching")
    node_keys = ["side", "time", "key"]
    rows = entries.select("entry_id", lit("e"), *ENTRY_MATCH_COLUMNS)
    rows = materialize(
        rows.union(visits.select("visit_id", lit("v"), *VISIT_MATCH_COLUMNS)).toDF(
            "id", *node_keys
        )
    )
    nodes = materialize(
        rows.groupBy(node_keys).agg(
            concat("side", F.min("id").cast("string")).alias("node")
        )
    )
    entry_nodes = (
        nodes.filter("side = 'e'").drop("side").toDF(*ENTRY_MATCH_COLUMNS, "a")
    )
    visit_nodes = (
        nodes.filter("side = 'v'").drop("side").toDF(*VISIT_MATCH_COLUMNS, "b")
    )
    pairs = filter_score(
        find_scored_pairs(entry_nodes, visit_nodes, rule), rule.threshold
    )
    edges = pairs.selectExpr("date(entry_datetime) AS part", "a", "b", "score")
    members = lookup_join(rows, nodes, node_keys).selectExpr(
        "date(time) AS part", "node", "id"
    )
    return CandidateGraph(*materialize_all(edges, members))


def partition_by_component(graph: CandidateGraph) -> CandidateGraph:
    """Partition the graph by connected component, dropping the members of isolated nodes."""
    edges = graph.edges.drop("part")
    members = graph.members.drop("part")
    nodes = edges.select(explode(array("a", "b")).alias("node")).distinct()
    components = materialize(label_components(nodes, "node", edges))
    edges = lookup_join(edges, components.toDF("a", "part"), ["a"])
    return CandidateGraph(
        *materialize_all(
            edges, lookup_join(members, components.toDF("node", "part"), ["node"])
        )
    )


def expand_edges_to_pairs(edges: DataFrame, members: DataFrame) -> DataFrame:
    """Expand each edge into one row per ``entry_id`` and ``visit_id`` combination of its two nodes' ``members``."""
    members = members.select("node", "id")
    return lookup_join(
        lookup_join(edges, members.toDF("a", "entry_id"), ["a"]),
        members.toDF("b", "visit_id"),
        ["b"],
    )


def extract_mutual_best_pairs(
    graph: CandidateGraph,
) -> tuple[DataFrame, CandidateGraph]:
    """Return pairs that greedy best-first matching is guaranteed to select, and the remaining graph.

    A pair is guaranteed if it ranks first for both endpoints. So are the subsequent members of its two nodes, up to
    the id of a competing candidate with the same score, which resolves many duplicates in one step.
    """
    ranked = _rank_members(graph.members)
    first_member_pairs = materialize(
        expand_edges_to_pairs(graph.edges, ranked.filter("rank = 1"))
    )

    def select_best_edges(endpoint: str, other_id: str) -> DataFrame:
        best_two = top_n_per_group(
            first_member_pairs,
            [endpoint],
            [desc("score"), "entry_id", "visit_id"],
            2,
            place="place",
        )
        runner_up = lead(struct("score", other_id)).over(
            Window.partitionBy(endpoint).orderBy("place")
        )
        tied_id = when(runner_up["score"] == col("score"), runner_up[other_id]).alias(
            f"tied_{other_id}"
        )
        return (
            best_two.select("a", "b", "score", "place", tied_id)
            .filter("place = 1")
            .drop("place")
        )

    mutual_best = select_best_edges("a", "visit_id").join(
        select_best_edges("b", "entry_id"), ["a", "b", "score"]
    )
    matched = _pair_members_by_rank(mutual_best, ranked).filter(
        "(entry_id > tied_entry_id OR visit_id > tied_visit_id) IS NOT TRUE"
    )
    return _take(matched, first_member_pairs.select(graph.edges.columns), ranked)


def extract_forced_pairs(graph: CandidateGraph) -> tuple[DataFrame, CandidateGraph]:
    """Return pairs that a maximum-weight matching requires, and the remaining graph without surplus duplicates.

    An optimal matching saturates one endpoint of every edge. If both endpoints have more members than all their
    other neighbours could match, the smaller of the two surpluses must therefore be matched along this edge.
    """
    ranked = _rank_members(graph.members)
    node_sizes = graph.members.groupBy("node").count()
    edges = graph.edges
    for endpoint in "ab":
        edges = lookup_join(
            edges, node_sizes.toDF(endpoint, f"{endpoint}_size"), [endpoint]
        )
    edges = materialize(edges)
    neighbour_capacity = materialize(
        edges.selectExpr("stack(2, a, b_size, b, a_size) AS (node, size)")
        .groupBy("node")
        .sum("size")
    )
    for endpoint in "ab":
        edges = lookup_join(
            edges, neighbour_capacity.toDF(endpoint, f"{endpoint}_reach"), [endpoint]
        )

    forced = edges.withColumn(
        "forced", expr("a_size + b_size - greatest(a_reach, b_reach)")
    ).filter("forced > 0")
    for endpoint in "ab":
        forced = top_n_per_group(forced, [endpoint], [desc("forced"), "a", "b"])
    matchable = lookup_join(
        ranked, neighbour_capacity.toDF("node", "reach"), ["node"]
    ).filter("rank <= reach")
    return _take(
        _pair_members_by_rank(forced, ranked).filter("rank <= forced"),
        graph.edges,
        matchable,
    )


def _rank_members(members: DataFrame) -> DataFrame:
    return materialize(running_total(members, ["node"], "id", lit(1), into="rank"))


def _pair_members_by_rank(edges: DataFrame, ranked: DataFrame) -> DataFrame:
    """Pair the n-th member of each edge's entry node with the n-th of its visit node. Edges must not share nodes."""
    ranked = ranked.select("node", "rank", "id")
    with_entries = lookup_join(ranked.toDF("a", "rank", "entry_id"), edges, ["a"])
    return lookup_join(
        with_entries, ranked.toDF("b", "rank", "visit_id"), ["b", "rank"]
    )


def _take(
    pairs: DataFrame, edges: DataFrame, members: DataFrame
) -> tuple[DataFrame, CandidateGraph]:
    pairs = materialize(pairs.select("a", "b", *PAIR_COLUMNS))
    matched = pairs.selectExpr("stack(2, a, entry_id, b, visit_id) AS (node, id)")
    members = materialize_to_parquet(
        members.join(matched, ["node", "id"], "left_anti").select("part", "node", "id")
    )
    for endpoint in "ab":
        edges = lookup_join(
            edges, members.select(col("node").alias(endpoint)).distinct(), [endpoint]
        )
    return pairs.select(*PAIR_COLUMNS), CandidateGraph(
        materialize_to_parquet(edges), members
    )
