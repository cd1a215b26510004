"""Document quality scoring with a conditional random field (CRF) that labels each line as good or bad."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from swipelink.llm.chain_crf import ChainCrf, fit_chain_crf
from swipelink.llm.frames import bounded_sample, with_struct_fields
from swipelink.llm.texts import (
    iter_text_chunks,
    mark_repeated_trigrams,
    to_list_array,
    map_characters,
    factorize,
    apply_text_kernel,
    mark_duplicates,
    split_lines,
    split_words,
    to_struct_array,
    iter_text_slices,
)
from swipelink.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_SPACE, _LOWER, _UPPER, _DIGIT, _PUNCTUATION, _SYMBOL = _CLASSES = range(6)
# Punctuation common in prose, followed by sentence-ending punctuation.
_PROSE_PUNCTUATION = ".,;:?'\"()-’“”。，、"
_TERMINAL_PUNCTUATION = [".", "?", "!", '"', "”", "。"]
_NUM_FEATURES = 14


def fit_line_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
    max_documents: int = 5_000,
    max_lines: int = 100_000,
    penalty: float = 0.1,
) -> ChainCrf:
    """Fit the CRF on documents labelled 1 (good) or 0 (bad). Each line inherits its document's label.

    Documents are concatenated in pairs so that the training sequences include label transitions. Null labels and
    labels with no matching document are ignored, and duplicates count once. With no labels, every line scores 0.5.

    Args:
        max_documents: Maximum number of labels to sample. The sample's line features are collected to the driver.
        max_lines: Maximum total lines in the sample. Whole documents are included up to this limit.
    """
    labels_df = labels.select(
        col(id_col).alias("id"), col(label_col).cast("int").alias("label")
    ).dropna()
    sample_df = broadcast(
        bounded_sample(labels_df.filter("label IN (0, 1)"), max_documents)
    )
    examples_df = (
        documents.select(col(id_col).alias("id"), col(text_col).alias("text"))
        .join(sample_df, "id")
        .distinct()
    )
    sort_key = xxhash64("id", "label", "text").alias("ticket")
    features_df = with_struct_fields(
        examples_df,
        apply_text_kernel(
            _extract_flat_features, "lines long, features array<float>", "text"
        ),
    )
    eligible_df = features_df.select(sort_key, "label", "lines", "features").filter(
        col("lines") <= max_lines
    )
    # The unpartitioned window is safe because it only runs over the bounded sample.
    cumulative_df = eligible_df.withColumn(
        "lines_so_far", F.sum("lines").over(Window.orderBy("ticket"))
    )
    train_table = (
        cumulative_df.filter(col("lines_so_far") <= max_lines)
        .toArrow()
        .sort_by("ticket")
    )

    line_counts = train_table["lines"].to_numpy()
    chain_lengths = np.add.reduceat(line_counts, np.arange(0, len(line_counts), 2))
    features = _add_context_features(
        pc.list_flatten(train_table["features"]).to_numpy().reshape(-1, _NUM_FEATURES),
        chain_lengths,
    )
    return fit_chain_crf(
        features,
        chain_lengths,
        np.repeat(train_table["label"].to_numpy(), line_counts).astype(float),
        penalty,
    )


def score_quality(
    documents: DataFrame, model: ChainCrf, text_col: str = "text"
) -> DataFrame:
    """Add ``line_scores``, ``good_lines`` and ``score`` without a shuffle.

    ``line_scores`` holds each line's marginal probability of being good, and ``good_lines`` flags scores of at least
    0.5. ``score`` is the mean line score, weighted by non-whitespace character count. A text with no words scores 0.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        features, weights, doc_indices = _extract_line_features(texts)
        line_counts = np.bincount(doc_indices)
        marginals = model.marginals(
            _add_context_features(features, line_counts), line_counts
        )
        score = np.bincount(doc_indices, marginals * weights) / np.maximum(
            np.bincount(doc_indices, weights), 1
        )
        return to_struct_array(
            line_scores=to_list_array(marginals, line_counts),
            good_lines=to_list_array(marginals >= 0.5, line_counts),
            score=score,
        )

    schema = "line_scores array<double>, good_lines array<boolean>, score double"
    return with_struct_fields(
        documents, apply_text_kernel(score_batch, schema, text_col)
    )


def _extract_flat_features(texts: pa.Array) -> pa.Array:
    features, _, doc_indices = _extract_line_features(texts)
    line_counts = np.bincount(doc_indices)
    return to_struct_array(
        lines=line_counts,
        features=to_list_array(features.ravel(), line_counts * _NUM_FEATURES),
    )


def _extract_line_features(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each line's features (roughly in [0, 1]), non-whitespace character count and document index."""
    lines, doc_indices = split_lines(texts)
    class_counts = np.concatenate(
        [
            sum(map(_count_character_classes, iter_text_chunks(lines[row_slice])))
            for row_slice in iter_text_slices(lines)
        ]
    )
    non_space_counts = class_counts[:, _LOWER:]
    char_counts = non_space_counts.sum(axis=1)

    words, line_indices = split_words(lines)
    word_ids = factorize(words)
    word_counts = np.maximum(np.bincount(line_indices, minlength=len(lines)), 1)
    word_masks = (
        pc.utf8_length(words).to_numpy() <= 3,
        (np.diff(word_ids, prepend=-1) == 0) & (np.diff(line_indices, prepend=-1) == 0),
        mark_duplicates(word_ids, line_indices),
        mark_repeated_trigrams(word_ids, doc_indices[line_indices]),
        pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False),
    )
    last_character = pc.utf8_slice_codeunits(pc.utf8_rtrim_whitespace(lines), -1)
    features = [
        non_space_counts / np.maximum(char_counts, 1)[:, None],
        *(
            np.bincount(line_indices[mask], minlength=len(lines)) / word_counts
            for mask in word_masks
        ),
        np.log1p(char_counts) / 8,
        np.log1p(char_counts / word_counts) / 2,
        pc.is_in(last_character, pa.array(_TERMINAL_PUNCTUATION)).to_numpy(
            zero_copy_only=False
        ),
        mark_duplicates(factorize(lines), doc_indices) & (char_counts > 0),
    ]
    return np.column_stack(features).astype(np.float32), char_counts, doc_indices


def _count_character_classes(lines: pa.Array) -> np.ndarray:
    """Count each line's characters by class."""
    classes, line_indices = map_characters(lines, _character_class, np.uint8)
    return np.bincount(
        line_indices * len(_CLASSES) + classes, minlength=len(lines) * len(_CLASSES)
    ).reshape(len(lines), -1)


def _character_class(character: str) -> int:
    if character.isalpha():
        return _UPPER if character.isupper() else _LOWER
    if character.isspace():
        return _SPACE
    if character.isdigit():
        return _DIGIT
    return _PUNCTUATION if character in _PROSE_PUNCTUATION else _SYMBOL


def _add_context_features(
    features: np.ndarray, chain_lengths: np.ndarray
) -> np.ndarray:
    """Append the previous and next lines' features and a bias term to each line's features.

    At chain boundaries, the line's own features replace those of the missing neighbour.
    """
    chain_ends = np.cumsum(chain_lengths)
    prev_indices = np.arange(len(features)) - 1
    next_indices = np.arange(len(features)) + 1
    prev_indices[chain_ends - chain_lengths] += 1
    next_indices[chain_ends - 1] -= 1
    return np.column_stack(
        [
            features,
            features[prev_indices],
            features[next_indices],
            np.ones(len(features)),
        ]
    )
