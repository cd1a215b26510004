import math
from collections import Counter

import numpy as np
import pytest

from swipelink.llm.mixing import (
    MixTarget,
    count_words,
    mix_sources,
    compute_source_weights,
)
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    as_dicts,
    clashes_survive,
    make_documents,
    prose,
    with_conflicting_columns,
    words_of,
)

AVAILABLE_TOKENS = np.array([900_000, 90_000, 9_000, 1_000])


def compute_mixture_stats(spark, target):
    totals = spark.createDataFrame(
        [(size,) for size in AVAILABLE_TOKENS.tolist()], "available long"
    ).coalesce(1)
    table = (
        compute_source_weights(totals, target)
        .toArrow()
        .sort_by([("available", "descending")])
    )
    exponent = table["exponent"][0].as_py()
    weights = table["weight"].to_numpy()
    assert weights == pytest.approx(
        AVAILABLE_TOKENS**exponent / (AVAILABLE_TOKENS**exponent).sum()
    )
    return (
        exponent,
        -(weights * np.log(weights)).sum() / math.log(4),
        table["budget"].to_numpy() / AVAILABLE_TOKENS,
    )


def test_exponent_achieves_target_entropy(spark):
    _, entropy, epochs = compute_mixture_stats(
        spark, MixTarget(entropy=0.8, max_epochs=math.inf)
    )
    assert entropy == pytest.approx(
        0.8, abs=1e-6
    ) and epochs @ AVAILABLE_TOKENS == pytest.approx(1_000_000, abs=2)


def test_max_epochs_takes_precedence_over_target_entropy(spark):
    _, entropy, epochs = compute_mixture_stats(
        spark, MixTarget(entropy=0.8, max_epochs=3)
    )
    assert entropy < 0.8 and epochs.max() == 3


def test_exponent_reaches_bounds_for_extreme_targets(spark):
    assert (
        compute_mixture_stats(spark, MixTarget(entropy=1, max_epochs=math.inf))[0] == 0
    )
    exponent, _, epochs = compute_mixture_stats(
        spark, MixTarget(max_epochs=2, tokens=10**9)
    )
    assert exponent == 1 and epochs.tolist() == [2] * 4


def test_sampling_fills_budgets_evenly_regardless_of_partitioning(spark):
    source_expr = (
        "CASE WHEN id < 2700 THEN 'hot' WHEN id < 2950 THEN 'mid' END AS source"
    )
    docs = spark.range(3000).selectExpr(
        "id AS doc_id", source_expr, "10 + id % 30 AS n_tokens"
    )
    target = MixTarget(entropy=0.9, max_epochs=math.inf)
    mix, repartitioned_mix = (
        mix_sources(df, target, block_tokens=400) for df in (docs, docs.repartition(5))
    )
    assert "Python" not in mix._jdf.queryExecution().executedPlan().toString()
    samples = sorted(as_dicts(mix), key=lambda row: (row["position"], row["doc_id"]))
    assert samples == sorted(
        as_dicts(repartitioned_mix), key=lambda row: (row["position"], row["doc_id"])
    )

    total_tokens = sum(10 + doc_id % 30 for doc_id in range(3000))
    for source, doc_ids in (
        ("hot", range(2700)),
        ("mid", range(2700, 2950)),
        (None, range(2950, 3000)),
    ):
        source_samples = [row for row in samples if row["source"] == source]
        budget, sample_counts = source_samples[0]["weight"] * total_tokens, Counter(
            row["doc_id"] for row in source_samples
        )
        assert sum(row["n_tokens"] for row in source_samples) == pytest.approx(
            budget, abs=20
        )
        assert sum(
            row["n_tokens"] for row in source_samples if row["position"] <= 0.3
        ) == pytest.approx(0.3 * budget, abs=20)
        assert np.ptp([sample_counts[doc_id] for doc_id in doc_ids]) <= 1
    first_epoch_blocks, second_epoch_blocks = (
        list(
            dict.fromkeys(
                row["block"]
                for row in samples
                if (row["source"], row["epoch"]) == ("mid", epoch)
            )
        )
        for epoch in (0, 1)
    )
    assert (
        sorted(first_epoch_blocks) == sorted(second_epoch_blocks)
        and first_epoch_blocks != second_epoch_blocks
    )


def test_handles_edge_case_rows(spark):
    duplicate_row = {"doc_id": None, "text": prose(1)}
    texts = [*EDGE_CASE_TEXTS, prose(2, 200_000)]
    docs = with_conflicting_columns(
        make_documents(spark, [*texts, duplicate_row, duplicate_row]),
        "origin",
        "budget",
        "EPOCH",
    )
    samples = as_dicts(mix_sources(docs.withColumn("n_tokens", count_words("text"))))
    assert Counter(row["text"] for row in samples) == Counter(
        [*filter(words_of, texts), prose(1), prose(1)]
    )
    assert all(
        row["n_tokens"] == len(words_of(row["text"])) and row["epoch"] == 0
        for row in samples
    )
    assert all(clashes_survive(row) and row["budget"] == "mine" for row in samples)
    assert mix_sources(
        make_documents(spark, []).withColumn("n_tokens", count_words("text"))
    ).isEmpty()
