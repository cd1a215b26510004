"""Learn name aliases such as nicknames, initials and transliterated accents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_except,
    array_max,
    array_min,
    arrays_overlap,
    col,
    concat,
    count_if,
    expr,
)

from swipelink.functions.text import split_words


def learn_name_aliases(labelled_df: DataFrame) -> DataFrame:
    """Return word substitutions seen in true matches, with a smoothed ``confidence`` that each indicates a match.

    A pair counts as a substitution if its names share a word and each has exactly one word that the other lacks.
    """
    tokens_df = labelled_df.select(
        "same_person",
        split_words(col("entry_key")).alias("a"),
        split_words(col("visit_key")).alias("b"),
    )
    token_diff_df = tokens_df.filter(arrays_overlap("a", "b")).select(
        "same_person",
        array_except("a", "b").alias("only_a"),
        array_except("b", "a").alias("only_b"),
    )
    word_pair = concat("only_a", "only_b")
    return (
        token_diff_df.filter("size(only_a) = 1 AND size(only_b) = 1")
        .groupBy(
            array_min(word_pair).alias("word_a"), array_max(word_pair).alias("word_b")
        )
        .agg(
            count_if("same_person").alias("same_pairs"),
            count_if(~col("same_person")).alias("other_pairs"),
        )
        .filter("same_pairs > 0")
        .withColumn(
            "confidence", expr("(same_pairs + 1) / (same_pairs + other_pairs + 2)")
        )
    )
