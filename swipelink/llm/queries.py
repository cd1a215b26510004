"""Queries that run the corpus operators on a data directory's standard tables. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    crc32,
    lit,
    nullif,
    size,
)

from swipelink.llm.decontamination import Benchmark, find_leaks
from swipelink.llm.language import fit_language_profiles, identify_language
from swipelink.llm.licences import scan_licences
from swipelink.llm.line_quality import fit_line_model, score_quality
from swipelink.llm.lm_scoring import PieceModel, score_likelihood
from swipelink.llm.mixing import count_words, mix_sources
from swipelink.llm.quality_rules import (
    apply_thresholds,
    fit_thresholds,
    compute_text_metrics,
    build_metric_sketches,
)
from swipelink.llm.simhash import SimHash, group_near_duplicates
from swipelink.llm.texts import limit_arrow_batch_size
from swipelink.queries.tables import table
from swipelink.sources.parquet import repartition_across_cores
from swipelink.workspace import materialize_to_parquet

# Default vocabulary file, resolved relative to the TOKENIZER_DIR environment variable.
VOCABULARY_FILE = "piece_bpe_32k.model"
QUALITY_THRESHOLD = 0.7


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a line-level model trained on labels from a 75% split."""
    documents = _load_documents(spark, data_dir)
    is_held_out = _in_fold(2, of=4)
    scored_df = score_quality(
        documents,
        fit_line_model(
            documents, table(spark, data_dir, "labels").filter(~is_held_out)
        ),
    )
    return scored_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
        size("good_lines").alias("n_lines"),
        size(array_remove("good_lines", True)).alias("n_bad_lines"),
    )


def document_likelihood(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Compute each document's log10 probability under subword and word-level models trained on an 80% split."""
    model = PieceModel.load(
        vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
    documents = _load_documents(spark, data_dir).select(
        "doc_id", _in_fold(1, of=5).alias("held_out"), "text"
    )
    scored_df = score_likelihood(documents, model, training=~col("held_out"))
    return scored_df.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized mix with rebalanced source weights."""
    documents = table(spark, data_dir, "documents")
    return mix_sources(
        materialize_to_parquet(
            documents.select("doc_id", "source", count_words("text").alias("n_tokens"))
        )
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag contamination: one row per document and leaked item, or a single row with a null item if it is clean."""
    documents = _load_documents(spark, data_dir)
    leaks_df = find_leaks(documents, Benchmark(table(spark, data_dir, "benchmark")))
    joined_df = documents.select("doc_id").join(
        leaks_df.hint("merge"), "doc_id", "left"
    )
    return joined_df.select(
        "doc_id",
        col("passage_start").isNotNull().alias("contaminated"),
        *leaks_df.columns[1:],
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest ID in its group of exact and near duplicates."""
    return group_near_duplicates(
        _load_documents(spark, data_dir), SimHash(shingle_words=3, radius=3)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on an 80% split."""
    documents = _load_documents(spark, data_dir)
    is_held_out = _in_fold(0, of=5)
    predictions_df = identify_language(
        documents, fit_language_profiles(documents.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes the quality rules fitted to its language and source."""
    metrics_df = materialize_to_parquet(
        compute_text_metrics(_load_documents(spark, data_dir)).drop("text")
    )
    evaluated_df = apply_thresholds(
        metrics_df, fit_thresholds(build_metric_sketches(metrics_df))
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return evaluated_df.select(
        "doc_id", *metric_cols, "base_failed", "kept", failed_rules
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document (null if none) and the supporting sentence IDs."""
    scanned_df = scan_licences(
        _load_documents(spark, data_dir).select("doc_id", "text")
    )
    delimited_cols = (
        nullif(array_join(name, ","), lit("")).alias(name)
        for name in ("licences", "sentence_ids")
    )
    return scanned_df.select("doc_id", *delimited_cols, "n_unexplained")


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    limit_arrow_batch_size(spark)
    return repartition_across_cores(table(spark, data_dir, "documents"), "doc_id")


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string")) % of == fold
