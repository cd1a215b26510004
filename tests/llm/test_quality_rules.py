from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from swipelink.llm.quality_rules import (
    METRIC_COLUMNS,
    apply_thresholds,
    fit_thresholds,
    compute_text_metrics,
    build_metric_sketches,
)
from swipelink.llm.sketches import (
    RELATIVE_ERROR,
    merge_sketches,
    estimate_quantiles,
    build_sketches,
)
from tests.helpers import rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    as_dicts,
    clashes_survive,
    make_documents,
    junk,
    prose,
    with_conflicting_columns,
    words_of,
)


def reference_measures(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    return [
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


def fit_and_apply_thresholds(docs):
    metrics_df = compute_text_metrics(docs)
    return as_dicts(
        apply_thresholds(metrics_df, fit_thresholds(build_metric_sketches(metrics_df)))
    )


def test_metrics_match_reference_implementation(spark):
    edge_cases = [
        "a a a a",
        "a b",
        "c a b",
        "c",
        "a b c A b c",
        "a b\nc a b c",
        "x\nx \nx\n \n \nx\r",
        "<é>|#",
    ]
    for row in as_dicts(
        compute_text_metrics(
            make_documents(
                spark,
                [
                    *EDGE_CASE_TEXTS,
                    *edge_cases,
                    *edge_cases,
                    junk(1),
                    prose(2, 250_000),
                ],
            )
        )
    ):
        assert [row[name] for name in METRIC_COLUMNS] == reference_measures(row["text"])


def test_base_rules_are_exact_at_threshold_boundaries(spark):
    def make_text(n_distinct, n_repeats):
        return " ".join([*map(str, range(n_distinct)), *["again"] * n_repeats])

    metrics_df = compute_text_metrics(
        make_documents(
            spark,
            [make_text(49, 0), make_text(50, 0), make_text(25, 25), make_text(25, 26)],
        )
    )
    assert [row["base_failed"] for row in as_dicts(metrics_df)] == [
        True,
        False,
        False,
        True,
    ]


def test_sketches_merge_exactly_and_stay_within_error_bound(spark):
    values = [0.0] * 300 + np.random.default_rng(1).lognormal(0, 3, 1700).tolist()
    df = spark.createDataFrame(
        [*enumerate(values), (0, None)], "number long, value double"
    )
    global_sketch = build_sketches(df, {}, {"size": col("value")})
    partial_sketches = build_sketches(
        df, {"part": col("number") % 7}, {"size": col("value")}
    )
    assert rows(merge_sketches(partial_sketches, [])) == rows(global_sketch)
    quantiles = {"low": 0.1, "middle": 0.5, "high": 0.99}
    estimates = estimate_quantiles(global_sketch, [], quantiles).first()
    for name, quantile in quantiles.items():
        assert estimates[name] == pytest.approx(
            np.quantile(values, quantile, method="inverted_cdf"), rel=RELATIVE_ERROR
        )


def test_thresholds_are_per_source_with_language_fallback(spark):
    clean = [
        {"text": prose(seed), "source": "web" if seed < 100 else None}
        for seed in range(140)
    ]
    code = [{"text": junk(seed), "source": "code"} for seed in range(35)]
    outliers = [
        {"text": junk(1), **overrides}
        for overrides in ({}, {"source": None}, {"source": "rare"}, {"lang": "xx"})
    ]
    result = {
        row["doc_id"]: row
        for row in fit_and_apply_thresholds(
            make_documents(spark, clean + code + outliers)
        )
    }
    assert {doc_id for doc_id, row in result.items() if not row["kept"]} == {
        175,
        176,
        177,
    }
    assert "symbols" in result[175]["failed_rules"]


def test_handles_edge_case_rows(spark):
    duplicate_row = {"doc_id": None, "text": prose(1), "lang": None, "source": None}
    result = fit_and_apply_thresholds(
        with_conflicting_columns(
            make_documents(spark, [*EDGE_CASE_TEXTS, *[duplicate_row] * 40]),
            "kept",
            "N_WORDS",
            "metric",
            "values",
        )
    )
    assert Counter((row["doc_id"] is None, row["kept"]) for row in result) == {
        (True, True): 40,
        (False, False): 8,
    }
    assert all(map(clashes_survive, result))
    assert fit_and_apply_thresholds(make_documents(spark, [])) == []
