"""Allow or block URLs using explicit rules, falling back to boosted trees on lexical URL features.

Training and inference use only DataFrame operations. Inference requires no shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_sort,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    greatest,
    length,
    lit,
    log1p,
    log2,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    struct,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from swipelink.llm.boosting import BoostedTrees, BoostingParams, fit_boosted_trees
from swipelink.llm.frames import bounded_sample, pack_row, unpack_row
from swipelink.workspace import materialize

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
# Suffixes to collect statistics for: the host's last label, its last two labels, and the path's file extension.
_SUFFIX_EXPRESSIONS = {
    "tld": "substring_index(host, '.', -1)",
    "domain": "substring_index(host, '.', -2)",
    "extension": "regexp_extract(path, '[.]([A-Za-z0-9]{1,8})$')",
}
# Pseudocount for smoothing a suffix's block rate towards the overall rate.
_PRIOR_URLS = 10


@dataclass(frozen=True)
class UrlModel:
    """A fitted URL classifier: the trees, the counts for its suffix features, and the training set's block rate."""

    trees: BoostedTrees
    suffix_counts: DataFrame
    block_rate: float


def fit_url_model(
    labelled: DataFrame,
    url: str = "url",
    blocked: str = "blocked",
    max_examples: int = 50_000,
    boosting: BoostingParams = BoostingParams(),
) -> UrlModel:
    """Fit a model on URLs with boolean labels, dropping duplicates and rows with a null URL or label.

    Args:
        max_examples: Maximum training sample size. Also bounds the suffix counts, which are broadcast.
    """
    pairs = labelled.select(
        col(url).alias("url"), col(blocked).cast("boolean").alias("blocked")
    ).dropna()
    parallelism = labelled.sparkSession.sparkContext.defaultParallelism
    sample = materialize(
        _with_url_parts(
            bounded_sample(pairs, max_examples).repartition(parallelism, "url")
        )
    )
    keys = explode(
        array(*(_suffix_key(name, col("half")) for name in _SUFFIX_EXPRESSIONS))
    )
    by_suffix = sample.select(keys.alias("key"), "blocked").groupBy("key")
    counts = materialize(
        by_suffix.agg(count("*").alias("urls"), count_if("blocked").alias("blocks"))
    )
    (block_rate,) = sample.select(zeroifnull(avg(col("blocked").cast("int")))).first()

    features = _build_features(block_rate)
    examples = (
        _with_suffix_counts(sample, counts)
        .withColumns(features)
        .select(*features, "blocked")
    )
    return UrlModel(
        fit_boosted_trees(examples, list(features), "blocked", boosting),
        counts,
        block_rate,
    )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Mapping[str, str] | None = None,
    url: str = "url",
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, the matched ``rule`` (or null), ``verdict``, and the model's ``block_probability``.

    The host extends from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased. The path extends
    from there to the next ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    Args:
        rules: Verdicts keyed by host and path prefix, such as ``{"example.org/es/": "block"}``. A rule matches its
            host and all subdomains if the URL's path has that prefix. The longest match wins, and ties go to block.
        threshold: A URL that matches no rule is blocked if its probability exceeds this value.
    """
    enriched = _with_suffix_counts(
        _with_url_parts(pack_row(pages, url=coalesce(url, lit("")))),
        model.suffix_counts,
    )
    scored = enriched.withColumns(_build_features(model.block_rate)).withColumn(
        "block_probability", model.trees.probability()
    )
    with_rules = scored.withColumn("decision", _first_matching_rule(rules or {}))
    prediction = when(col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    classified = with_rules.withColumns(
        {
            "rule": col("decision.rule"),
            "verdict": coalesce("decision.verdict", prediction),
        }
    )
    return unpack_row(
        classified, "host", "path", "rule", "verdict", "block_probability"
    )


def _first_matching_rule(rules: Mapping[str, str]) -> Column:
    cases = []
    for rule in sorted(
        rules, key=lambda pattern: (-len(pattern), rules[pattern] != BLOCK, pattern)
    ):
        if rules[rule] not in (ALLOW, BLOCK):
            raise ValueError(f"the verdict of {rule!r} must be {ALLOW!r} or {BLOCK!r}")
        host, slash, path = rule.partition("/")
        is_match = concat(lit("."), "host").endswith(f".{host.lower()}") & col(
            "path"
        ).startswith(slash + path)
        cases.append(
            when(
                is_match,
                struct(lit(rule).alias("rule"), lit(rules[rule]).alias("verdict")),
            )
        )
    return coalesce(*cases, lit(None).cast("struct<rule string, verdict string>"))


def _with_url_parts(df: DataFrame) -> DataFrame:
    host, path = (regexp_extract("url", _HOST_AND_PATH, group) for group in (1, 2))
    lowercase_host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return df.withColumns(
        {"host": lowercase_host, "path": path, "half": xxhash64("url") < 0}
    )


def _suffix_key(name: str, fold: Column) -> Column:
    return xxhash64(lit(name), expr(_SUFFIX_EXPRESSIONS[name]), fold)


def _with_suffix_counts(df: DataFrame, counts: DataFrame) -> DataFrame:
    """Join out-of-fold suffix counts to avoid target leakage. URLs are split into two folds by hash."""
    for name in _SUFFIX_EXPRESSIONS:
        suffix_counts = broadcast(
            counts.toDF(f"{name}_key", f"{name}_urls", f"{name}_blocks")
        )
        df = df.join(
            suffix_counts, _suffix_key(name, ~col("half")) == col(f"{name}_key"), "left"
        )
    return df


def _build_features(block_rate: float) -> dict[str, Column]:
    def count_matches(text: Column | str, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def entropy_term(char: Column) -> Column:
        probability = 1 - length(replace("url", char)) / length("url")
        return -probability * log2(probability)

    query = regexp_extract("url", r"^[^?#]*\?([^#]*)", 1)
    distinct_chars = array_sort(
        array_distinct(regexp_extract_all("url", lit("(?s)."), 0))
    )
    features = {
        "url_length": length("url"),
        "host_length": length("host"),
        "host_depth": count_matches("host", "[^.]+"),
        "path_depth": count_matches("path", "[^/]+"),
        "host_hyphens": count_matches("host", "-"),
        "digit_ratio": count_matches("url", "[0-9]") / greatest(length("url"), lit(1)),
        "host_digit_ratio": count_matches("host", "[0-9]")
        / greatest(length("host"), lit(1)),
        "entropy": aggregate(
            distinct_chars, lit(0.0), lambda acc, char: acc + entropy_term(char)
        ),
        "parameters": count_matches(query, "[^&]+"),
        "valued_parameters": count_matches(query, "=[^&]+"),
    }
    for name in _SUFFIX_EXPRESSIONS:
        num_urls = zeroifnull(f"{name}_urls")
        num_blocked = zeroifnull(f"{name}_blocks")
        features[f"{name}_frequency"] = log1p(num_urls)
        features[f"{name}_block_rate"] = (num_blocked + _PRIOR_URLS * block_rate) / (
            num_urls + _PRIOR_URLS
        )
    return {name: feature.cast("double") for name, feature in features.items()}
