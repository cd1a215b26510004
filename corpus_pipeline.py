"""Build a training mix from raw documents: language ID, quality filters, deduplication, decontamination and mixing.

Every stage takes ``(spark, docs, sf_dir)`` and fits any statistics it needs on its input. All stages but the last
only filter rows and preserve extra columns. Every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from swipelink.llm.decontamination import Benchmark, drop_contaminated
from swipelink.llm.frames import pack_row, unpack_row
from swipelink.llm.language import (
    UNDETERMINED,
    fit_language_profiles,
    identify_language,
)
from swipelink.llm.mixing import count_words, mix_sources
from swipelink.llm.quality_rules import (
    apply_thresholds,
    fit_thresholds,
    compute_text_metrics,
    build_metric_sketches,
)
from swipelink.llm.simhash import SimHash, drop_near_duplicates
from swipelink.llm.texts import limit_arrow_batch_size
from swipelink.queries.tables import table
from swipelink.workspace import materialize_to_parquet

# Below this score, over 75% of a text's n-grams are missing from even the closest language profile.
MIN_LANGUAGE_SCORE = 0.25


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or match none of the languages in the corpus's ``lang`` column.

    Rows are classified by text only, so a row's own ``lang`` may be null. Duplicate rows are all kept or all dropped.
    """
    limit_arrow_batch_size(spark)
    predictions = identify_language(
        pack_row(docs, text=col("text")), fit_language_profiles(docs)
    )
    return unpack_row(
        predictions.filter(
            (col("lang_pred") != UNDETERMINED) & (col("score") >= MIN_LANGUAGE_SCORE)
        )
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short, repetitive, or outliers for their language and source (both nullable).

    Metrics are computed twice to avoid persisting or shuffling the texts. Duplicate rows are all kept or all dropped.
    """
    limit_arrow_batch_size(spark)
    metrics = compute_text_metrics(
        pack_row(docs, text=col("text"), lang=col("lang"), source=col("source"))
    )
    return unpack_row(
        apply_thresholds(
            metrics, fit_thresholds(build_metric_sketches(metrics))
        ).filter("kept")
    )


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Null and empty texts form one cluster."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs, SimHash(shingle_words=3, radius=3))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains an item from the benchmark table in ``sf_dir``. Null and empty texts are kept."""
    limit_arrow_batch_size(spark)
    return drop_contaminated(docs, Benchmark(table(spark, sf_dir, "benchmark")))


def mix_to_target(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sample, with ``n_tokens`` and the ``mix_sources`` columns; ``position`` is the training order.

    Texts with no words are never sampled. Null counts as its own source, and duplicate rows as separate documents.
    """
    return mix_sources(docs.withColumn("n_tokens", count_words("text")))


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", keep_one_copy),
    ("benchmark_decontamination", keep_uncontaminated),
    ("source_mixing", mix_to_target),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet in the shared directory."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir))
    return docs
