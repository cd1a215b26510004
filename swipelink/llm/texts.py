"""Utilities for splitting a task's Arrow batches into slices, and texts into lines, words and characters.

A slice holds up to a megabyte of whole texts, or a single longer text, so task memory scales with the longest text
rather than the partition size. Lines, words and characters are returned as a flat array, along with
``parent_indices`` that map each element to its source text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from swipelink.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WHITESPACE_PATTERN = re.compile(rb"[\x20\x09-\x0D]")
# Kernels with many iterations per slice benefit from large slices. Others are as fast on small ones and save memory.
SLICE_BYTES = 1 << 20
SHORT_SLICE_BYTES = 1 << 18
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 * SLICE_BYTES
# Added to each text's byte length to cap a slice at 2**15 rows.
_ROW_OVERHEAD_BYTES = 32
# The base of polynomial hashes: 2**64 divided by the golden ratio.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to :data:`BATCH_BYTES`, unless the session already sets a limit.

    The default batch is 10,000 rows, and an executor holds several copies of it off-heap.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def clean_text(text: Column | str) -> Column:
    """Convert the text to valid UTF-8, replacing null with an empty string."""
    return make_valid_utf8(coalesce(text, lit("")))


def apply_text_kernel(
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: Column | str,
    size: int = SLICE_BYTES,
) -> Column:
    """Apply ``kernel`` as an Arrow UDF over slices of ``size`` bytes. It must return one value per text."""

    @arrow_udf(return_type)
    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(texts[row_slice]) for row_slice in iter_text_slices(texts, size)]
        )

    return apply_to_slices(clean_text(text))


def iter_text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    return iter_weighted_slices(
        pc.binary_length(texts).to_numpy() + _ROW_OVERHEAD_BYTES, size
    )


def iter_text_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield the slice unchanged or, if it is a single long text, in consecutive chunks split at word boundaries.

    Character-level processing uses about 50 bytes per character, so long texts are processed in chunks.
    """
    if len(texts) != 1:
        yield texts
        return
    text, start = texts[0].as_buffer(), 0
    while boundary := _WHITESPACE_PATTERN.search(text, start + SLICE_BYTES):
        yield pa.array([text[start : boundary.start()].to_pybytes()], texts.type)
        start = boundary.start()
    yield pa.array([text[start:].to_pybytes()], texts.type)


def iter_weighted_slices(weights: np.ndarray, size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most ``size``. An oversized item gets its own slice."""
    cum_weights, start = np.cumsum(weights), 0
    while start < len(cum_weights):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cum_weights, cum_weights[start] - weights[start] + size, "right"
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def iter_timestep_indices(
    lengths: np.ndarray, backwards: bool = False
) -> Iterator[np.ndarray]:
    """Yield indices into concatenated sequences by timestep: all first items, then all second items, and so on."""
    longest_first = np.argsort(-lengths, kind="stable")
    ends = np.cumsum(lengths)
    starts = (ends - 1 if backwards else ends - lengths)[longest_first]
    for step, num_active in enumerate(
        len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    ):
        yield starts[:num_active] + (-step if backwards else step)


def split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all lines, including blank ones, and their parent indices. Every text has at least one line."""
    lines = pc.split_pattern(texts, "\n")
    return lines.flatten(), pc.list_parent_indices(lines).to_numpy()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the matches of :data:`WORD_PATTERN` and their parent indices."""
    words = pc.ascii_split_whitespace(texts)
    non_empty = pc.not_equal(words.flatten(), "")
    return (
        words.flatten().filter(non_empty),
        pc.list_parent_indices(words).filter(non_empty).to_numpy(),
    )


def map_characters(
    texts: pa.Array, func: Callable[[str], int], dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text with a space on both sides and return each character's ``func`` value and parent index."""
    padded = [f" {text} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32).astype(
        np.intp
    )
    distinct_code_points = np.flatnonzero(np.bincount(code_points))
    lookup_table = np.zeros(distinct_code_points[-1] + 1, dtype)
    lookup_table[distinct_code_points] = [
        func(chr(code_point)) for code_point in distinct_code_points
    ]
    return lookup_table[code_points], np.repeat(
        np.arange(len(padded)), list(map(len, padded))
    )


def factorize(strings: pa.Array) -> np.ndarray:
    """Encode strings as zero-based integer codes, one per distinct value."""
    return strings.dictionary_encode().indices.to_numpy().astype(np.int64)


def mark_duplicates(codes: np.ndarray, parent_indices: np.ndarray) -> np.ndarray:
    """Return a mask of the :func:`factorize` codes that already occurred earlier in the same text."""
    return pd.Index(parent_indices * len(codes) + codes).duplicated()


def mark_repeated_trigrams(
    word_codes: np.ndarray, parent_indices: np.ndarray
) -> np.ndarray:
    """Return a mask of the words, given as :func:`factorize` codes, covered by a trigram repeated in their text."""
    num_words = len(word_codes)
    covered = np.zeros(num_words, bool)
    if num_words >= 3:
        # Re-encode per text so that a trigram never matches one from another text or one spanning two texts.
        per_text_codes = pd.factorize(parent_indices * num_words + word_codes)[0]
        bigram_codes = pd.factorize(
            per_text_codes[:-2] * num_words + per_text_codes[1:-1]
        )[0]
        repeated = pd.Index(bigram_codes * num_words + per_text_codes[2:]).duplicated(
            keep=False
        )
        for shift in range(3):
            covered[shift : num_words - 2 + shift] |= repeated
    return covered


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )
