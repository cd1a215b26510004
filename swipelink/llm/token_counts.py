"""Count the tokens in a corpus and sum per-token values for each document.

A text is tokenized into its words, with A-Z lowercased, followed by a single :data:`END` token.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    zeroifnull,
)

from swipelink.llm.frames import pack_row, unpack_row, with_struct_fields
from swipelink.llm.texts import (
    SLICE_BYTES,
    clean_text,
    to_list_array,
    apply_text_kernel,
    split_words,
    to_struct_array,
    iter_text_slices,
)
from swipelink.operators.joins import lookup_join
from swipelink.shipping import register_pickle_by_value
from swipelink.workspace import materialize_to_parquet

register_pickle_by_value(__name__)

# Words never contain a newline, so it is safe to use as the end-of-text token.
END = "\n"
# Maximum size in bytes of the frequent-token lookup table shipped with each task.
COMMON_BYTES = 12 << 20


def count_tokens(
    documents: DataFrame, training: Column, text: str = "text"
) -> DataFrame:
    """Return each distinct ``token``, its ``occurrences``, and its ``train_count`` where ``training`` is true."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"], 4 * SLICE_BYTES):
                vocab, token_ids, parent_indices = _tokenize(batch["text"][row_slice])
                is_training = batch["training"][row_slice].to_numpy(
                    zero_copy_only=False
                )[parent_indices]
                counts = [
                    np.bincount(ids, minlength=len(vocab))
                    for ids in (token_ids, token_ids[is_training])
                ]
                yield pa.record_batch(
                    [vocab, *counts], ["token", "occurrences", "train_count"]
                )

    input_df = documents.select(
        clean_text(text).alias("text"), training.eqNullSafe(True).alias("training")
    )
    partial_counts = input_df.mapInArrow(
        count_partition, "token string, occurrences long, train_count long"
    )
    return partial_counts.groupBy("token").agg(
        *(F.sum(name).alias(name) for name in ("occurrences", "train_count"))
    )


def sum_over_tokens(
    documents: DataFrame, vocab_df: DataFrame, values: Sequence[str], text: str = "text"
) -> DataFrame:
    """Replace the text column with the sum of each ``values`` column over its tokens, as doubles.

    ``vocab_df`` is the output of :func:`count_tokens` for these documents, with the ``values`` columns added. It
    grows with the corpus, so only the most frequent tokens are looked up map-side. The remaining tokens are joined,
    which keeps the join small and free of hot keys.
    """
    is_frequent = _frequent_token_filter(vocab_df, len(values))
    frequent = (
        vocab_df.filter(is_frequent)
        .select("token", *(col(name).cast("double") for name in values))
        .toArrow()
    )
    frequent_tokens = frequent["token"].combine_chunks()
    frequent_values = [np.append(frequent[name].to_numpy(), 0) for name in values]

    def sum_frequent_tokens(texts: pa.Array) -> pa.Array:
        vocab, token_ids, parent_indices = _tokenize(texts)
        lookup_indices = (
            pc.index_in(vocab, frequent_tokens).fill_null(-1).to_numpy()[token_ids]
        )
        sums = np.column_stack(
            [
                np.bincount(parent_indices, column[lookup_indices])
                for column in frequent_values
            ]
        )
        rare = np.flatnonzero(lookup_indices < 0)
        return to_struct_array(
            sums=to_list_array(sums.ravel(), np.full(len(texts), len(frequent_values))),
            rare=to_list_array(
                vocab.take(token_ids[rare]),
                np.bincount(parent_indices[rare], minlength=len(texts)),
            ),
        )

    # The placeholder column keeps the struct of passthrough columns from being empty.
    packed = pack_row(documents.withColumn(values[0], lit(0)), text=col(text))
    partial_sums = with_struct_fields(
        packed,
        apply_text_kernel(
            sum_frequent_tokens, "sums array<double>, rare array<string>", "text"
        ),
    )
    passthrough = col("row").dropFields(f"`{text}`").alias("row")
    # Generated row ids are nondeterministic, so materialize them before using them as a join key.
    staged = materialize_to_parquet(
        partial_sums.select(
            monotonically_increasing_id().alias("number"), passthrough, "sums", "rare"
        )
    )

    rare_tokens = lookup_join(
        staged.select("number", explode("rare").alias("token")),
        vocab_df.filter(~is_frequent),
        ["token"],
    )
    rare_sums = rare_tokens.groupBy("number").agg(
        *(F.sum(name).alias(name) for name in values)
    )
    totals = {name: col("sums")[i] + zeroifnull(name) for i, name in enumerate(values)}
    return unpack_row(
        staged.join(rare_sums.hint("merge"), "number", "left").withColumns(totals),
        *values,
    )


def _frequent_token_filter(vocab_df: DataFrame, num_values: int) -> Column:
    """Build a predicate on ``occurrences`` that selects the most frequent tokens, up to :data:`COMMON_BYTES`."""
    frequency_bucket = floor(8 * log2("occurrences"))
    bucket_sizes = vocab_df.groupBy(frequency_bucket).agg(
        F.sum(octet_length("token") + 4 + 8 * num_values)
    )
    min_bucket = math.inf
    remaining_bytes = COMMON_BYTES
    for bucket, size in sorted(bucket_sizes.collect(), reverse=True):
        remaining_bytes -= size
        if remaining_bytes < 0:
            break
        min_bucket = bucket
    return frequency_bucket >= min_bucket


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary, plus the vocabulary id and parent index of every token in order."""
    words, parent_indices = split_words(pc.ascii_lower(texts))
    encoded = words.dictionary_encode()
    word_counts = np.bincount(parent_indices, minlength=len(texts))
    token_ids = np.insert(
        encoded.indices.to_numpy(), np.cumsum(word_counts), len(encoded.dictionary)
    )
    vocab = pa.concat_arrays([encoded.dictionary, pa.array([END], words.type)])
    return vocab, token_ids, np.repeat(np.arange(len(texts)), word_counts + 1)
