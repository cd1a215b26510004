"""Quality rules with adaptive thresholds per language and source.

Typical metric values vary: source code differs from news, and German words are longer than English ones. A document
therefore fails a rule only if it is an outlier for its language and source, based on the interquartile range (IQR).
Unlike a percentile cutoff, IQR bounds drop nothing from a clean source.

    metrics_df = compute_text_metrics(documents)
    evaluated_df = apply_thresholds(metrics_df, fit_thresholds(build_metric_sketches(metrics_df)))
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    lit,
    map_from_entries,
    size,
    struct,
    try_divide,
    when,
)

from swipelink.llm.frames import pack_row, unpack_row, with_struct_fields
from swipelink.llm.sketches import merge_sketches, estimate_quantiles, build_sketches
from swipelink.llm.texts import (
    SHORT_SLICE_BYTES,
    mark_repeated_trigrams,
    factorize,
    apply_text_kernel,
    mark_duplicates,
    split_lines,
    split_words,
    to_struct_array,
)
from swipelink.operators.joins import broadcast_if_small
from swipelink.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

SYMBOLS = b"#*$%&|<>"
METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class QualityRule:
    """An outlier check on the ratio of two metrics.

    Attributes:
        least_spread: Minimum IQR used to compute the bounds. Most texts contain no symbols, so without this floor
            a single symbol would make a text an outlier.
        two_sided: Whether low values fail as well as high ones.
    """

    name: str
    numerator: str
    denominator: str
    least_spread: float
    two_sided: bool = False

    def value(self) -> Column:
        return try_divide(self.numerator, self.denominator)


RULES = (
    QualityRule("word_length", "word_chars", "n_words", 0.4, two_sided=True),
    QualityRule("symbols", "n_symbols", "n_words", 0.03),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", 0.12),
    QualityRule("repeated_words", "n_repeat_words", "n_words", 0.12),
)


def compute_text_metrics(
    documents: DataFrame,
    text_col: str = "text",
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add the :data:`METRIC_COLUMNS` (all 0 for empty text) and ``base_failed``.

    ``word_chars`` counts code points in words, ``n_symbols`` occurrences of :data:`SYMBOLS`, ``n_lines`` non-blank
    lines, ``n_dup_lines`` non-blank lines that duplicate an earlier line, and ``n_repeat_words`` words in repeated
    trigrams. ``base_failed`` flags texts that are too short or too repetitive regardless of source.
    """
    schema = ", ".join(f"{name} long" for name in METRIC_COLUMNS)
    metrics_df = with_struct_fields(
        documents,
        apply_text_kernel(_compute_metrics_batch, schema, text_col, SHORT_SLICE_BYTES),
    )
    word_count = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * word_count
    return metrics_df.withColumn(
        "base_failed", (word_count < min_words) | is_repetitive
    )


def build_metric_sketches(
    metrics_df: DataFrame,
    lang_col: str = "lang",
    source_col: str = "source",
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Build a quantile sketch per rule, language and source, excluding ``base_failed`` rows.

    A null language or source is treated as its own group. Sketches from separate batches can be stored and unioned.
    """
    group_keys = {
        "lang": col(lang_col).cast("string"),
        "source": col(source_col).cast("string"),
    }
    return build_sketches(
        metrics_df.filter("NOT base_failed"),
        group_keys,
        {rule.name: rule.value() for rule in rules},
    )


def fit_thresholds(
    sketches: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    iqr_multiplier: float = 3.0,
    min_documents: int = 30,
) -> DataFrame:
    """Compute each ``scope``'s ``fences``, a map from rule name to its ``low`` and ``high`` bounds.

    The bounds lie ``iqr_multiplier`` IQRs beyond the quartiles. A scope is either ``[lang, source]`` or ``[lang]``,
    which merges the sketches of all sources for that language. Scopes with fewer than ``min_documents`` are omitted.
    """
    scopes = explode(array(array("lang", "source"), array("lang")))
    merged_df = merge_sketches(sketches.withColumn("scope", scopes), ["scope"])
    quartiles_df = estimate_quantiles(
        merged_df, ["scope"], {"lower": 0.25, "upper": 0.75}
    ).filter(col("count") >= min_documents)

    def compute_bounds(rule: QualityRule) -> Column:
        margin = iqr_multiplier * greatest(
            col("upper") - col("lower"), lit(rule.least_spread)
        )
        low = col("lower") - margin if rule.two_sided else lit(0.0)
        return when(
            col("metric") == rule.name,
            struct(low.alias("low"), (col("upper") + margin).alias("high")),
        )

    bounds_by_rule = map_from_entries(
        collect_list(struct("metric", coalesce(*map(compute_bounds, rules))))
    )
    return quartiles_df.groupBy("scope").agg(bounds_by_rule.alias("fences"))


def apply_thresholds(
    metrics_df: DataFrame,
    thresholds: DataFrame,
    lang_col: str = "lang",
    source_col: str = "source",
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Add ``failed_rules`` and ``kept``, which is true if the row is not ``base_failed`` and passes every rule.

    Bounds are inclusive. If a document's source has no thresholds, it falls back to those of its language. If neither
    has any, the rules are skipped. The thresholds table is size-checked and broadcast if it is small enough.
    """
    source_scope = array(col(lang_col).cast("string"), col(source_col).cast("string"))
    rule_values = struct(*(rule.value().alias(rule.name) for rule in rules))
    packed_df = pack_row(
        metrics_df,
        own=source_scope,
        wider=F.slice(source_scope, 1, 1),
        values=rule_values,
    )
    lookup_df = broadcast_if_small(thresholds.select("scope", "fences"))
    for scope_col in ("own", "wider"):
        packed_df = packed_df.join(
            lookup_df.toDF(scope_col, f"{scope_col}_fences"), scope_col, "left"
        )

    def flag_violation(rule: QualityRule) -> Column:
        bounds = coalesce("own_fences", "wider_fences")[rule.name]
        return when(
            ~col("values")[rule.name].between(bounds["low"], bounds["high"]), rule.name
        )

    evaluated_df = packed_df.withColumn(
        "failed_rules", array_compact(array(*map(flag_violation, rules)))
    )
    is_valid = ~col("row.base_failed") & (size("failed_rules") == 0)
    return unpack_row(evaluated_df.withColumn("kept", is_valid), "failed_rules", "kept")


def _compute_metrics_batch(texts: pa.Array) -> pa.Array:
    def sum_by_document(
        doc_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(doc_indices, weights, len(texts)).astype(np.int64)

    lines, line_to_doc = split_lines(texts)
    words, word_to_line = split_words(lines)
    word_to_doc = line_to_doc[word_to_line]
    has_word = np.bincount(word_to_line, minlength=len(lines)) > 0
    encoded = texts.cast(pa.large_binary()).to_pylist()
    return to_struct_array(
        n_words=sum_by_document(word_to_doc),
        word_chars=sum_by_document(word_to_doc, pc.utf8_length(words).to_numpy()),
        n_symbols=np.array(
            [len(text) - len(text.translate(None, SYMBOLS)) for text in encoded]
        ),
        n_lines=sum_by_document(line_to_doc[has_word]),
        n_dup_lines=sum_by_document(
            line_to_doc[has_word & mark_duplicates(factorize(lines), line_to_doc)]
        ),
        n_repeat_words=sum_by_document(
            word_to_doc[mark_repeated_trigrams(factorize(words), word_to_doc)]
        ),
    )
