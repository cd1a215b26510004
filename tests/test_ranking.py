import random
import statistics
from collections import Counter

import pytest

from swipelink.operators.ranking import (
    lower_median,
    mode_per_group,
    running_total,
    sample_per_group,
)
from tests.helpers import collect_as_map, rows


@pytest.fixture(scope="module")
def values() -> list[tuple]:
    rng = random.Random(5)
    return [
        (rng.choice("aab"), rng.randint(-40, 40) * 100_000, rng.randint(1, 3))
        for _ in range(200)
    ]


def test_running_total_spans_buckets_and_includes_ties(spark, values):
    df = spark.createDataFrame(values, "key string, at long, weight long")
    expected = [
        (
            *row,
            sum(
                other[2]
                for other in values
                if other[0] == row[0] and other[1] <= row[1]
            ),
        )
        for row in values
    ]
    assert rows(running_total(df, ["key"], "at", "weight", "total")) == Counter(
        expected
    )


def test_median_returns_lower_middle_value(spark, values):
    values = [*values, ("even", 1, 1), ("even", 2, 1)]
    df = spark.createDataFrame(values, "key string, at long, weight long")
    expanded = {
        key: [value for k, value, weight in values if k == key for _ in range(weight)]
        for key in ("a", "b", "even")
    }
    expected = {
        key: (statistics.median_low(group_values), len(group_values))
        for key, group_values in expanded.items()
    }
    assert (
        collect_as_map(
            lower_median(df, ["key"], "at", "weight"), "key", "median", "total"
        )
        == expected
    )


def test_mode_breaks_ties_by_lowest_value(spark):
    df = spark.createDataFrame(
        [(1, value) for value in "ccbba"], "key long, value string"
    )
    assert rows(mode_per_group(df, ["key"], "value")) == {(1, "b", 2, 5): 1}


def test_samples_are_exact_size_uniform_and_independent_of_row_order(spark):
    df = spark.range(20_005).selectExpr("id", "id < 20000 AS large")
    sample = rows(
        sample_per_group(df, ["large"], "id", 400),
        "large",
        "draw_number",
        "group_rows",
        "id",
    )
    assert {row[:3] for row in sample} == {
        (True, n + 1, 20_000) for n in range(400)
    } | {(False, n + 1, 5) for n in range(5)}
    quartile_counts = Counter(row[3] // 5000 for row in sample if row[0])
    assert all(70 < quartile_counts[quartile] < 130 for quartile in range(4))
    assert set(
        rows(sample_per_group(df.repartition(3), ["large"], "id", 400), "id")
    ) == {row[3:] for row in sample}
