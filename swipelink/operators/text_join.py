"""Text similarity joins that avoid a cross join when no time band narrows the search."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from swipelink.functions.minhash import BANDS, minhash_buckets
from swipelink.functions.text import char_bigrams, sort_words
from swipelink.operators.joins import BlockJoin, lookup_join
from swipelink.operators.similar_pairs import (
    TILE_SCALE,
    SimilarityCondition,
    similar_pairs,
)
from swipelink.workspace import materialize, materialize_all

TOKEN_SORT_ONLY = (0.0, 1.0, 0.0)
# Below this ratio, two texts are not guaranteed to share a bigram.
LOWEST_FILTERED_RATIO = 200 / 3
# MinHash buckets are grouped into blocks of about this many rows.
BUNDLE_ROWS = 1000


def similar_texts(
    left: DataFrame,
    right: DataFrame,
    left_col: str,
    right_col: str,
    threshold: float,
    by: Sequence[str] = (),
    best: int | None = None,
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Return all pairs with equal ``by`` keys whose texts have a token-sort ``score`` of at least the threshold.

    Small groups are compared directly. Otherwise prefix filtering compares two texts only if they share one of their
    rarest bigrams, which every similar pair does (Chaudhuri, Ganti and Kaushik, "A primitive operator for similarity
    joins in data cleaning", 2006). The result is exact either way.

    Args:
        best: If given, pairs that cannot rank in their left row's top ``best`` may be omitted.
        tie_break: With ``best``, the right columns that break score ties, in ascending order.
    """
    condition = SimilarityCondition(
        left_col, right_col, TOKEN_SORT_ONLY, threshold, best, tuple(tie_break)
    )
    can_prefix_filter = threshold >= LOWEST_FILTERED_RATIO
    if by:
        blocks = BlockJoin(left, right, by, TILE_SCALE)
        if not (blocks.crowded and can_prefix_filter):
            return similar_pairs(blocks, condition)
    if not can_prefix_filter:
        raise ValueError(
            f"without groups, the threshold must be at least {LOWEST_FILTERED_RATIO:.1f}"
        )

    rare_bigrams = materialize(
        _select_rare_bigrams(
            left.select(left_col)
            .union(right.select(right_col))
            .toDF("text")
            .distinct(),
            threshold,
        )
    )
    left, right = (
        lookup_join(side, rare_bigrams.toDF(text_col, "_pair"), [text_col])
        for side, text_col in ((left, left_col), (right, right_col))
    )
    return (
        similar_pairs(BlockJoin(left, right, [*by, "_pair"], TILE_SCALE), condition)
        .drop("_pair")
        .distinct()
    )


def _select_rare_bigrams(texts: DataFrame, threshold: float) -> DataFrame:
    """Select enough of each text's rarest bigrams that any similar text must share at least one.

    A character outside the common subsequence breaks at most one bigram of that subsequence. So texts of
    lengths m and n with ratio t share at least 1 + (1.5t - 1)(m + n) bigrams, and n is at least mt / (2 - t).
    """
    bigrams = texts.select(
        "text", explode(char_bigrams(sort_words(col("text")))).alias("pair")
    )
    with_counts = lookup_join(bigrams, bigrams.groupBy("pair").count(), ["pair"])
    ranked = with_counts.groupBy("text").agg(
        sort_array(collect_list(struct("count", "pair"))).alias("pairs")
    )
    ratio = threshold / 100
    length = size("pairs") - 1
    min_overlap = ceil(length * ((3 * ratio - 2) / (2 - ratio)) - 1e-9).cast("int") + 1
    rarest = F.slice("pairs.pair", 1, size("pairs") - min_overlap + 1)
    return ranked.select("text", explode(array_distinct(rarest)))


def approx_similar_texts(
    left: DataFrame, right: DataFrame, threshold: float = 90.0
) -> DataFrame:
    """Find most pairs of unequal texts in two single-column tables whose token-sort ``score`` meets a high threshold.

    Person names are too short and too numerous for any bigram to be rare, so they are blocked by MinHash bands
    instead. Every returned score is exact, and the result is deterministic.
    """
    (left_col,), (right_col,) = left.columns, right.columns
    left, right = materialize_all(left.distinct(), right.distinct())
    # There are nearly as many buckets as rows, so counting rows per bucket would cost as much as the search. Count per
    # block of buckets instead; within a block, a text is compared only with those in its own bucket.
    num_blocks = left.union(right).count() * BANDS // BUNDLE_ROWS + 1

    def assign_buckets(texts: DataFrame, text_col: str) -> DataFrame:
        hashed = texts.withColumn(
            "_buckets", minhash_buckets(sort_words(col(text_col)))
        )
        exploded = hashed.select(text_col, explode("_buckets").alias("_bucket"))
        return exploded.withColumn(
            "_bundle", pmod(xxhash64("_bucket"), lit(num_blocks))
        )

    blocks = BlockJoin(
        assign_buckets(left, left_col),
        assign_buckets(right, right_col),
        ["_bundle"],
        TILE_SCALE,
    )
    pairs = similar_pairs(
        blocks,
        SimilarityCondition(
            left_col, right_col, TOKEN_SORT_ONLY, threshold, between=("_bucket",) * 3
        ),
    )
    return (
        pairs.filter(col(left_col) != col(right_col))
        .select(left_col, right_col, "score")
        .distinct()
    )
