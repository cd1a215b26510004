"""Matching that blocks on name tokens as well as time, to avoid comparing unrelated names in a dense time band."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_distinct,
    array_union,
    col,
    collect_list,
    explode,
    expr,
    lit,
    ln,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from swipelink.config import DEFAULT_RULE, Band, MatchRule
from swipelink.functions.minhash import minhash_buckets
from swipelink.functions.text import split_words
from swipelink.operators.filters import filter_matchable
from swipelink.operators.joins import lookup_join
from swipelink.operators.matching import (
    ENTRY_MATCH_COLUMNS,
    select_best_candidate,
    best_match_join,
    get_span_endpoints,
    with_candidate_names,
)
from swipelink.operators.time_band import join_top_candidates_in_band, time_band_join
from swipelink.workspace import materialize, materialize_all

# With these LSH settings, names sharing 60% of their bigrams collide about 75% of the time; unrelated names rarely do.
NAME_BANDS = 6
HASHES_PER_NAME_BAND = 3


def approx_best_match(
    entries: DataFrame, visits: DataFrame, rule: MatchRule = DEFAULT_RULE
) -> DataFrame:
    """Approximate ``best_match_join`` using only visits that share a token or a MinHash bucket with the entry.

    Buckets are computed from all character bigrams of the key, so they catch names with a typo in every token or
    with missing spaces. Whether two rows share a block depends only on their names. Every match satisfies the rule
    and has an exact score, but a few weak matches may be missed or suboptimal.
    """

    def with_blocking_keys(df: DataFrame, side: str) -> DataFrame:
        key = col(f"{side}_key")
        buckets = minhash_buckets(key, NAME_BANDS, HASHES_PER_NAME_BAND)
        blocking_keys = array_union(
            transform(split_words(key), lambda token: xxhash64(token)), buckets
        )
        return df.filter(key != "").withColumn("_block", blocking_keys)

    blocked_dfs = materialize_all(
        with_blocking_keys(entries, "entry"), with_blocking_keys(visits, "visit")
    )
    candidates = best_match_join(
        *(df.withColumn("_block", explode("_block")) for df in blocked_dfs),
        rule,
        by=["_block"],
    )
    return select_best_candidate(candidates.drop("_block"))


def match_rare_tokens(
    entries: DataFrame,
    visits: DataFrame,
    band: Band = DEFAULT_RULE.band,
    threshold: float = 0.5,
) -> DataFrame:
    """Match on the IDF-weighted Jaccard similarity of name tokens, returned as ``similarity``.

    A token's weight is ln((N + 2) / (d + 1)), where d of the N visits contain it. Blocking uses prefix filtering:
    with tokens ordered rarest first, a match must share one before the remaining weight share drops below the
    threshold. Only distinct names are paired, and the first visit for each similar name is then looked up.
    """
    if threshold <= 0:
        raise ValueError("the threshold must be above 0")
    entries, visits = materialize_all(
        filter_matchable(entries).select("entry_id", *ENTRY_MATCH_COLUMNS), visits
    )
    keys = entries.select("entry_key").union(visits.select("visit_key"))
    token_weights = materialize(_compute_token_weights(keys, visits, threshold))

    def with_token_weights(df: DataFrame, side: str) -> DataFrame:
        side_weights = token_weights.toDF(
            f"{side}_key", f"{side}_terms", f"{side}_weight", "telling"
        )
        return lookup_join(df, side_weights, [f"{side}_key"]).withColumn(
            "telling", explode("telling")
        )

    entry_endpoints = get_span_endpoints(entries, "entry", band)
    visit_endpoints = get_span_endpoints(visits, "visit", band)
    entry_endpoints, visit_endpoints = materialize_all(
        with_token_weights(entry_endpoints, "entry"),
        with_token_weights(visit_endpoints, "visit"),
    )
    pairs = time_band_join(entry_endpoints, visit_endpoints, band, by=["telling"])
    shared_tokens = F.filter(
        "entry_terms", lambda token: array_contains("visit_terms.word", token["word"])
    )
    pairs = pairs.withColumn(
        "shared",
        aggregate(shared_tokens, lit(0.0), lambda acc, token: acc + token["weight"]),
    )
    pairs = pairs.withColumn(
        "similarity",
        F.round(expr("shared / (entry_weight + visit_weight - shared)"), 6),
    )
    candidate_names = with_candidate_names(
        entries, pairs.filter(col("similarity") >= threshold), band, score="similarity"
    )
    return select_best_candidate(
        join_top_candidates_in_band(
            candidate_names, visits, ["visit_id"], band, by=["visit_key"]
        ),
        score="similarity",
    )


def _compute_token_weights(
    keys: DataFrame, visits: DataFrame, threshold: float
) -> DataFrame:
    """Return the weighted tokens, total weight and blocking tokens for each distinct key."""

    def explode_tokens(key_column: str) -> Column:
        return explode(array_distinct(split_words(col(key_column)))).alias("word")

    token_counts = visits.select(explode_tokens("visit_key")).groupBy("word").count()
    tokens = lookup_join(
        keys.toDF("key").distinct().select("key", explode_tokens("key")),
        token_counts,
        ["word"],
        "left",
    )
    tokens = tokens.withColumn(
        "weight", ln((visits.count() + 2) / (zeroifnull("count") + 1))
    )
    key_window = Window.partitionBy("key")
    remaining_share = F.sum("weight").over(
        key_window.orderBy("weight", "word")
    ) / F.sum("weight").over(key_window)
    # The tolerance covers similarities that only reach the threshold after rounding to six decimals.
    tokens = tokens.withColumn(
        "telling", when(remaining_share >= threshold - 1e-6, col("word"))
    )
    return tokens.groupBy("key").agg(
        sort_array(collect_list(struct("word", "weight"))),
        F.sum("weight"),
        collect_list("telling"),
    )
