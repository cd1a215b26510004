"""Language identification by rank-order profiles (Cavnar and Trenkle, "N-gram-based text categorization", 1994).

A profile ranks the most frequent letter n-grams of a text or a language. N-grams are lowercased, stay within a word
and may include its leading and trailing space. An n-gram's rank is the number of more frequent n-grams, so ties share
a rank and are included in or excluded from a profile together. N-grams are stored as 48-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, log2

from swipelink.llm.frames import with_struct_fields
from swipelink.llm.texts import (
    HASH_BASE,
    SHORT_SLICE_BYTES,
    clean_text,
    iter_text_chunks,
    map_characters,
    apply_text_kernel,
    iter_weighted_slices,
    to_struct_array,
)
from swipelink.operators.joins import broadcast_if_small
from swipelink.shipping import register_pickle_by_value
from swipelink.workspace import materialize

register_pickle_by_value(__name__)

UNDETERMINED = "und"
# Profiles are shipped with the tasks, so their size is capped. This allows a few thousand languages.
MAX_PROFILE_ROWS = 4_000_000
_GRAM_BITS = 48


@dataclass(frozen=True)
class LanguageProfiles:
    """Ranks of the top ``size`` n-grams of up to ``longest`` characters, keyed by language in alphabetical order."""

    ranks: dict[str, pd.Series]
    size: int
    longest: int


def fit_language_profiles(
    documents: DataFrame,
    lang: str = "lang",
    text: str = "text",
    size: int = 1000,
    longest: int = 4,
) -> LanguageProfiles:
    """Count and rank n-grams per language, ignoring documents whose language is null.

    Counts are pre-aggregated within tasks and shuffled by n-gram, so a dominant language does not cause skew. A
    language whose texts contain no letters gets no profile.
    """
    labelled_df = documents.select(
        col(lang).cast("string").alias("lang"), clean_text(text).alias("text")
    ).dropna()
    partial_counts_df = labelled_df.mapInArrow(
        partial(_count_ngrams_per_batch, longest=longest),
        "lang string, gram long, count long",
    )
    top_ngrams_df = materialize(
        _rank_top_ngrams(
            partial_counts_df.groupBy("lang", "gram").agg(
                F.sum("count").alias("count")
            ),
            size,
        )
    )
    if top_ngrams_df.count() > MAX_PROFILE_ROWS:
        raise ValueError(
            f"the profiles exceed {MAX_PROFILE_ROWS} n-grams; does {lang!r} hold languages?"
        )
    ranks_by_language = (
        top_ngrams_df.toArrow().to_pandas().set_index("gram").groupby("lang")["place"]
    )
    return LanguageProfiles(
        {language: ranks - 1 for language, ranks in ranks_by_language}, size, longest
    )


def identify_language(
    documents: DataFrame,
    profiles: LanguageProfiles,
    text: str = "text",
    document_size: int = 300,
) -> DataFrame:
    """Add ``lang_pred``, the language closest to the text's top ``document_size`` n-grams, and its ``score``.

    The out-of-place distance sums the absolute rank difference of each n-gram, with the profile size as the penalty
    for n-grams missing from the language's profile. ``score`` is 1 at zero distance and 0 at the maximum. Ties are
    broken alphabetically. Texts with no letters, or all texts if there are no profiles, are labelled
    ``und`` with a score of 0. No shuffle is required.
    """
    languages = np.array([*profiles.ranks, UNDETERMINED])
    vocab = pd.Index(
        sorted({ngram for ranks in profiles.ranks.values() for ngram in ranks.index}),
        dtype=np.int64,
    )
    indexed_profiles = [
        (vocab.get_indexer(ranks.index), ranks.to_numpy())
        for ranks in profiles.ranks.values()
    ]
    penalty = max(profiles.size, document_size)
    longest = profiles.longest

    def predict_language(texts: pa.Array) -> pa.Array:
        text_ids, ngrams, ranks = _build_document_profiles(
            texts, longest, document_size
        )
        vocab_ids = vocab.get_indexer(ngrams)
        max_distance = np.bincount(text_ids, minlength=len(texts)) * penalty
        best_lang_ids = np.full(len(texts), len(indexed_profiles))
        min_distance = np.full(len(texts), np.inf)
        for lang_id, (lang_vocab_ids, lang_ranks) in enumerate(indexed_profiles):
            rank_lookup = np.full(len(vocab) + 1, 2 * penalty)
            rank_lookup[lang_vocab_ids] = lang_ranks
            distance = np.bincount(
                text_ids,
                np.minimum(np.abs(rank_lookup[vocab_ids] - ranks), penalty),
                len(texts),
            )
            is_closer = (distance < min_distance) & (max_distance > 0)
            best_lang_ids[is_closer], min_distance[is_closer] = (
                lang_id,
                distance[is_closer],
            )
        return to_struct_array(
            lang_pred=languages[best_lang_ids],
            score=np.maximum(1 - min_distance / np.maximum(max_distance, 1), 0),
        )

    return with_struct_fields(
        documents,
        apply_text_kernel(
            predict_language, "lang_pred string, score double", text, SHORT_SLICE_BYTES
        ),
    )


def _count_ngrams_per_batch(
    batches: Iterator[pa.RecordBatch], longest: int
) -> Iterator[pa.RecordBatch]:
    """Yield the partial ``count`` per ``lang`` and ``gram`` for each batch."""
    for batch in batches:
        byte_lengths = pc.binary_length(batch["text"]).to_numpy()
        for language, row_idx in (
            batch.select(["lang"]).to_pandas().groupby("lang").indices.items()
        ):
            sub_batches = (
                batch["text"].take(row_idx[span])
                for span in iter_weighted_slices(
                    byte_lengths[row_idx], SHORT_SLICE_BYTES
                )
            )
            chunks = (
                chunk
                for sub_batch in sub_batches
                for chunk in iter_text_chunks(sub_batch)
            )
            ngrams, counts = reduce(
                _merge_counts,
                (_count_keys(chunk, np.zeros(len(chunk)), longest) for chunk in chunks),
            )
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(ngrams)),
                    "gram": ngrams,
                    "count": counts,
                }
            )


def _rank_top_ngrams(counts_df: DataFrame, size: int) -> DataFrame:
    """Return each language's n-grams whose 1-based frequency rank, ``place``, is at most ``size``.

    A histogram of the counts sets a frequency cutoff first, so most other n-grams are pruned before the rank window.
    """
    binned_df = materialize(counts_df.withColumn("grade", floor(4 * log2("count"))))
    histogram_df = binned_df.groupBy("lang", "grade").count()
    lang_window = Window.partitionBy("lang")
    count_above = F.sum("count").over(lang_window.orderBy(desc("grade"))) - col("count")
    top_bins_df = histogram_df.withColumn("above", count_above).where(
        col("above") < size
    )
    candidates_df = binned_df.join(
        broadcast_if_small(top_bins_df), ["lang", "grade"], "left_semi"
    )
    rank = F.rank().over(lang_window.orderBy(desc("count")))
    return candidates_df.select("lang", "gram", rank.alias("place")).where(
        col("place") <= size
    )


def _build_document_profiles(
    texts: pa.Array, longest: int, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, hash and rank of every n-gram whose rank within its text is less than ``size``."""
    text_ids, ngrams, counts = _count_ngrams(texts, np.arange(len(texts)), longest)
    rank_keys = ((text_ids + 1) << _GRAM_BITS) - counts
    sorted_keys = np.append(np.sort(rank_keys), 0)
    num_distinct = np.bincount(text_ids, minlength=len(texts))
    starts = np.cumsum(num_distinct) - num_distinct
    top_idx = np.flatnonzero(
        rank_keys <= sorted_keys[starts + np.minimum(num_distinct, size) - 1][text_ids]
    )
    return (
        text_ids[top_idx],
        ngrams[top_idx],
        np.searchsorted(sorted_keys[:-1], rank_keys[top_idx])
        - starts[text_ids[top_idx]],
    )


def _count_ngrams(
    texts: pa.Array, group_ids: np.ndarray, longest: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the group id, hash and count of every distinct n-gram in each group of texts."""
    keys, counts = reduce(
        _merge_counts,
        (_count_keys(chunk, group_ids, longest) for chunk in iter_text_chunks(texts)),
    )
    return keys >> _GRAM_BITS, keys & ((1 << _GRAM_BITS) - 1), counts


def _merge_counts(
    *counted: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*counted))
    # The keys come in a few sorted runs, which a stable sort only has to merge.
    order = np.argsort(keys, kind="stable")
    key_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    return keys[order[key_starts]], np.add.reduceat(counts[order], key_starts)


def _count_keys(
    texts: pa.Array, group_ids: np.ndarray, longest: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and their counts. Each key packs a group id (high bits) and n-gram hash (low bits)."""
    char_codes, text_ids = map_characters(
        texts, lambda char: ord(char.lower()[0] if char.isalpha() else " "), np.uint64
    )
    is_letter = char_codes != ord(" ")
    prefixes = (group_ids.astype(np.uint64) << _GRAM_BITS)[text_ids]
    hashes = char_codes * HASH_BASE
    is_valid = is_letter
    partial_counts = []
    for length in range(1, longest + 1):
        keys = prefixes[: len(hashes)] | hashes >> (64 - _GRAM_BITS)
        partial_counts.append(np.unique(keys[is_valid], return_counts=True))
        hashes = (hashes[:-1] + char_codes[length:]) * HASH_BASE
        # A bigram must contain a letter. In longer n-grams, all interior characters must be letters.
        is_valid = (
            is_letter[:-1] | is_letter[1:]
            if length == 1
            else is_valid[:-1] & is_letter[length - 1 : -1]
        )
    keys, counts = (
        np.concatenate(parts).view(np.int64) for parts in zip(*partial_counts)
    )
    return keys, counts
