import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col, spark_partition_id

from swipelink.config import Band
from swipelink.operators import components, joins
from swipelink.operators.joins import BlockJoin, broadcast_if_small, lookup_join
from swipelink.operators.text_join import similar_texts
from swipelink.operators.time_band import (
    count_in_band,
    join_first_in_band,
    join_nearest_in_band,
    time_band_join,
)
from tests import brute_force
from tests.helpers import groups, collect_as_map, rows


def final_plan(df, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def test_skewed_block_is_tiled_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(joins, "TILE_ROWS", 10)
    left, right = (
        spark.range(600).selectExpr("if(id % 3 = 0, 0, id) AS key", f"id AS {name}")
        for name in "ab"
    )
    pairs = BlockJoin(left, right, ["key"]).join(col("a") != col("b") + 3)
    assert rows(pairs) == rows(left.join(right, "key").filter("a != b + 3"))
    partition_sizes = rows(pairs.select(spark_partition_id()))
    assert max(partition_sizes.values()) < 0.3 * partition_sizes.total()


def test_block_sizes_are_counted_once(spark, monkeypatch):
    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    monkeypatch.setattr(joins, "TILE_ROWS", 10)
    rows_read = spark.sparkContext.accumulator(0)
    skewed_df = spark.range(100).selectExpr("id % 2 AS key")
    blocks = BlockJoin(
        skewed_df.mapInArrow(count_rows, skewed_df.schema), skewed_df, ["key"]
    )
    blocks.sides()
    assert len(blocks.tile) > 1 and rows_read.value == 100


def test_lookup_join_splits_skewed_partition(spark, capsys):
    session = spark.newSession()
    for setting in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{setting}", "1k")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    facts = session.range(30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 500) AS key", "md5(string(id)) AS x"
    )
    assert "skew=true" in final_plan(
        lookup_join(facts, facts.groupBy("key").count(), ["key"]), capsys
    )


@pytest.mark.parametrize(
    ("limit", "join"), [(10_000, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_broadcasts_only_tables_within_size_limit(
    limit, join, spark, monkeypatch, capsys
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    assert join in final_plan(
        spark.range(1000).join(broadcast_if_small(spark.range(100)), "id"), capsys
    )


@pytest.mark.parametrize("band", [Band(), Band(7, same_day=False)])
def test_band_operators_match_brute_force(band, spark):
    rng = random.Random(3)

    def generate_timestamps() -> dict:
        offsets = (
            timedelta(
                minutes=rng.randint(-70, 70), microseconds=rng.choice([0, 0, 1, -1])
            )
            for _ in range(40)
        )
        return dict(
            enumerate(
                dict.fromkeys(datetime(1970, 1, 1) + offset for offset in offsets)
            )
        )

    entry_times = generate_timestamps() | {99: datetime(1971, 1, 1)}
    visit_times = generate_timestamps()
    entries = spark.createDataFrame(
        entry_times.items(), "entry_id long, entry_datetime timestamp_ntz"
    )
    visits = spark.createDataFrame(
        visit_times.items(), "visit_id long, visit_datetime timestamp_ntz"
    )
    candidates = {
        entry_id: {
            visit_id: abs(visit_ts - entry_ts)
            for visit_id, visit_ts in visit_times.items()
            if abs(visit_ts - entry_ts) <= timedelta(minutes=band.minutes)
            and (visit_ts.date() == entry_ts.date() or not band.same_day)
        }
        for entry_id, entry_ts in entry_times.items()
    }

    expected_pairs = Counter(
        (entry_id, visit_id)
        for entry_id in candidates
        for visit_id in candidates[entry_id]
    )
    assert (
        rows(time_band_join(entries, visits, band), "entry_id", "visit_id")
        == expected_pairs
    )
    expected_counts = {
        entry_times[entry_id]: len(gaps) for entry_id, gaps in candidates.items()
    }
    assert (
        collect_as_map(
            count_in_band(entries, visits, band), "entry_datetime", "candidates"
        )
        == expected_counts
    )
    expected_first = {
        entry_id: min(gaps, default=None) for entry_id, gaps in candidates.items()
    }
    assert (
        collect_as_map(
            join_first_in_band(entries, visits, ["visit_id"], band),
            "entry_id",
            "visit_id",
        )
        == expected_first
    )
    expected_nearest = {
        entry_id: min(gaps, key=gaps.get)
        for entry_id, gaps in candidates.items()
        if gaps
    }
    assert (
        collect_as_map(
            join_nearest_in_band(entries, visits, band), "entry_id", "visit_id"
        )
        == expected_nearest
    )


@pytest.mark.parametrize("threshold", [70, 85])
def test_rare_bigram_filter_has_no_false_negatives(threshold, spark):
    rng = random.Random(threshold)
    texts = {
        "",
        "a",
        "abcdefghijklmnopqrst",
        "abcdefghijklmnopqxyz",
        "abcxefghiyklmnopzrst",
    }
    texts |= {"".join(rng.choices("abcé ", k=rng.randrange(12))) for _ in range(150)}
    left = spark.createDataFrame([(text,) for text in texts], "a string")
    actual = similar_texts(left, left.toDF("b"), "a", "b", threshold)
    assert rows(actual) == Counter(brute_force.similar_pairs(texts, texts, threshold))


@pytest.mark.parametrize("finishing_links", [0, 1000])
def test_connected_components_handle_long_chains_and_hubs(
    finishing_links, spark, monkeypatch
):
    monkeypatch.setattr(components, "FINISHING_LINKS", finishing_links)
    edges = (
        [(node, node + 1) for node in range(59)]
        + [(node, 70) for node in range(60, 90)]
        + [(90, 91), (91, 90)]
    )
    labelled = components.label_components(
        spark.range(93), "id", spark.createDataFrame(edges, "a long, b long")
    )
    assert groups(labelled, "id", "component") == set(
        map(frozenset, [range(60), range(60, 90), [90, 91], [92]])
    )


def test_connected_components_converge_on_very_long_chain(spark, monkeypatch):
    monkeypatch.setattr(components, "FINISHING_LINKS", 0)
    chain = spark.range(99_999).selectExpr("id AS a", "id + 1 AS b")
    assert (
        components.label_components(spark.range(100_000), "id", chain)
        .select("component")
        .distinct()
        .count()
        == 1
    )
