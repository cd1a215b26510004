"""Detect benchmark test items that have leaked into training documents.

Spark builds a BM25 index of the items. Each passage of each document is run as a query, block-max WAND retrieves
all items above a score threshold, and each candidate is verified by n-gram overlap with its question and answer.

Words are lowercased alphanumeric runs or single ideographs, so markup and punctuation do not prevent a match.
Index terms are word bigrams. With unigrams, the stop words in any passage would prevent items from being pruned.
"""

from __future__ import annotations

import math
import unicodedata
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    col,
    count,
    count_distinct,
    explode,
    floor,
    lit,
    log1p,
    pmod,
    posexplode,
    size,
    when,
    xxhash64,
)

from swipelink.llm.frames import document_key, pack_row, unpack_row
from swipelink.llm.texts import (
    HASH_BASE,
    iter_text_chunks,
    to_list_array,
    map_characters,
    apply_text_kernel,
    to_struct_array,
)
from swipelink.llm.wand import BlockMaxIndex
from swipelink.operators.joins import broadcast_if_small, lookup_join
from swipelink.shipping import register_pickle_by_value
from swipelink.workspace import materialize

register_pickle_by_value(__name__)

K1, B = 1.2, 0.75
# Items are indexed in units of at most STRIDE terms. Passages are sliding windows of 2 * STRIDE terms that start
# every STRIDE terms, so a copied unit is always fully contained in one passage.
STRIDE = 64
# Shorter answers are too common to identify an item, so they are not indexed. They are still verified.
MIN_ANSWER_WORDS = 8
_IDEOGRAPH_FLAG = 1 << 31
_LEAK_FIELDS = "passage_start long, bm25_share double, question_overlap double, answer_overlap double"


@dataclass(frozen=True)
class Benchmark:
    """Benchmark test items and the thresholds for detecting leaks.

    Items whose question has fewer than two words are never matched, and duplicate items count once.

    Attributes:
        answer: The answer column. If None, the last quarter of each question's words is used as its answer.
        min_bm25_share: The minimum BM25 score for a passage to retrieve a unit, as a fraction of the unit's self-score.
        min_overlap: A retrieved item counts as leaked if at least this fraction of the word trigrams in its question,
            or in its question and answer combined, occurs near the passage.
        shard_words: The approximate number of words per index shard shipped to tasks. Each shard takes one pass over
            the documents. Term statistics are computed over all items, so sharding does not affect the result.
    """

    items: DataFrame
    item_id: str = "item_id"
    question: str = "text"
    answer: str | None = None
    min_bm25_share: float = 0.4
    min_overlap: float = 0.6
    shard_words: int = 2_000_000


def find_leaks(
    documents: DataFrame,
    benchmark: Benchmark,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per document and leaked benchmark item. Duplicate documents count once.

    The columns are the nullable document id, ``item_id``, and, for the passage with the highest overlap (the
    first on ties), its word offset ``passage_start``, ``bm25_share``, ``question_overlap`` and
    ``answer_overlap``. The last is 0 for an item without an answer. Null and empty texts produce no rows.
    """
    return (
        _search_shards(documents, benchmark, doc_id, text)
        .distinct()
        .select(col("key.id").alias(doc_id), "leak.*")
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: Benchmark,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Drop the documents flagged by :func:`find_leaks` and return the remaining rows unchanged."""
    contaminated_keys = broadcast_if_small(
        _search_shards(documents, benchmark, doc_id, text).select("key").distinct()
    )
    return unpack_row(
        pack_row(documents, key=document_key(doc_id, text)).join(
            contaminated_keys, "key", "left_anti"
        )
    )


def _search_shards(
    documents: DataFrame, benchmark: Benchmark, doc_id: str, text: str
) -> DataFrame:
    items = materialize(_prepare_items(benchmark))
    postings = materialize(_build_postings(items))
    (total_words,) = items.select(F.sum(size("question") + size("answer"))).first()
    num_shards = max(math.ceil((total_words or 0) / benchmark.shard_words), 1)

    def search_shard(shard_id: int) -> DataFrame:
        shard_items, shard_postings = (
            df.filter(pmod("item", num_shards) == shard_id) for df in (items, postings)
        )
        shard = _IndexShard(
            shard_items.toArrow(),
            shard_postings.toArrow(),
            benchmark.min_bm25_share,
            benchmark.min_overlap,
        )
        fields = (
            f"item_id {items.schema['item_id'].dataType.simpleString()}, {_LEAK_FIELDS}"
        )
        leak = explode(apply_text_kernel(shard.leaks, f"array<struct<{fields}>>", text))
        return materialize(
            documents.select(
                document_key(doc_id, text).alias("key"), leak.alias("leak")
            )
        )

    return reduce(lambda acc, df: acc.union(df), map(search_shard, range(num_shards)))


def _prepare_items(benchmark: Benchmark) -> DataFrame:
    """Return deduplicated items with an ``item`` hash, ``item_id``, and ``question`` and ``answer`` word hashes."""

    def to_word_hash_lists(texts: pa.Array) -> pa.Array:
        hashes, word_counts = _tokenize_and_hash(texts)
        return to_list_array(hashes.view(np.int64), word_counts)

    def tokenize_column(column: Column | str) -> Column:
        return apply_text_kernel(to_word_hash_lists, "array<long>", column)

    items = benchmark.items.select(
        col(benchmark.item_id).alias("item_id"),
        tokenize_column(benchmark.question).alias("question"),
        tokenize_column(benchmark.answer or lit("")).alias("answer"),
    )
    if benchmark.answer is None:
        answer_len = floor(size("question") / 4).cast("int")
        question_len = size("question") - answer_len
        parts = {
            "question": F.slice("question", 1, question_len),
            "answer": F.slice("question", question_len + 1, answer_len),
        }
        items = items.withColumns(parts)
    return (
        items.distinct()
        .filter(size("question") >= 2)
        .withColumn("item", xxhash64(*items.columns))
    )


def _build_postings(items: DataFrame) -> DataFrame:
    """Build postings of ``item``, ``unit``, bigram (``first``, ``second``) and BM25 weight normalised per unit."""
    indexed_parts = array(
        col("question"), when(size("answer") >= MIN_ANSWER_WORDS, col("answer"))
    )
    parts_df = items.select(
        "item", posexplode(indexed_parts).alias("part", "words")
    ).dropna()
    num_terms = size("words") - 1
    bigrams = arrays_zip(
        F.slice("words", 1, num_terms).alias("first"),
        F.slice("words", 2, num_terms).alias("second"),
    )
    terms_df = parts_df.select(
        "item",
        "part",
        num_terms.alias("length"),
        posexplode(bigrams).alias("place", "term"),
    )
    unit_idx = floor(col("place") * ceil(col("length") / STRIDE) / col("length"))
    unit_terms_df = terms_df.select(
        "item", xxhash64("item", "part", unit_idx).alias("unit"), "term.*"
    )
    term_freq_df = materialize(
        unit_terms_df.groupBy(*unit_terms_df.columns).agg(count("*").alias("tf"))
    )
    num_units, total_length = term_freq_df.select(
        count_distinct("unit"), F.sum("tf")
    ).first()

    doc_freq_df = term_freq_df.groupBy("first", "second").agg(count("*").alias("df"))
    unit_window = Window.partitionBy("unit")
    tf = col("tf")
    doc_freq = col("df")
    relative_length = F.sum(tf).over(unit_window) * num_units / (total_length or 1)
    weight = (
        log1p((num_units - doc_freq + 0.5) / (doc_freq + 0.5))
        * tf
        * (K1 + 1)
        / (tf + K1 * (1 - B + B * relative_length))
    )
    weighted_df = lookup_join(
        term_freq_df, doc_freq_df, ["first", "second"]
    ).withColumn("weight", weight)
    impact = col("weight") / F.sum("weight").over(unit_window)
    return weighted_df.select("item", "unit", "first", "second", impact.alias("impact"))


class _IndexShard:
    """A shard of benchmark items with its BM25 index."""

    def __init__(
        self,
        items: pa.Table,
        postings: pa.Table,
        min_bm25_share: float,
        min_overlap: float,
    ) -> None:
        _, first_idx, units = np.unique(
            postings["unit"].to_numpy(), return_index=True, return_inverse=True
        )
        first, second = (
            postings[name].to_numpy().view(np.uint64) for name in ("first", "second")
        )
        self._index = BlockMaxIndex(
            _hash_bigrams(first, second), units, postings["impact"].to_numpy()
        )
        self._item_of_unit = pc.index_in(
            postings["item"].take(first_idx), items["item"]
        ).to_numpy()
        self._ids, *self._parts = (
            items[name].combine_chunks() for name in ("item_id", "question", "answer")
        )
        self._min_bm25_share = min_bm25_share
        self._min_overlap = min_overlap

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return the list of verified leaks for each text."""
        words, word_counts = _tokenize_and_hash(texts)
        ends = np.cumsum(word_counts)
        best_matches: dict[tuple[int, int], tuple] = {}
        for (text_id, item, start), score in sorted(
            self._retrieve(words, word_counts).items()
        ):
            overlap, *part_overlaps = self._verify(
                words[ends[text_id] - word_counts[text_id] : ends[text_id]], start, item
            )
            if (
                max(overlap, part_overlaps[0]) >= self._min_overlap
                and overlap > best_matches.get((text_id, item), (-1,))[0]
            ):
                best_matches[text_id, item] = (overlap, start, score, *part_overlaps)
        text_ids, items = np.array(list(best_matches), np.int64).reshape(-1, 2).T
        _, starts, scores, question_overlaps, answer_overlaps = (
            np.array(list(best_matches.values())).reshape(-1, 5).T
        )
        matches = to_struct_array(
            item_id=self._ids.take(items),
            passage_start=starts.astype(np.int64),
            bm25_share=scores.round(9),
            question_overlap=question_overlaps,
            answer_overlap=answer_overlaps,
        )
        return to_list_array(matches, np.bincount(text_ids, minlength=len(texts)))

    def _retrieve(
        self, words: np.ndarray, word_counts: np.ndarray
    ) -> dict[tuple[int, int, int], float]:
        """Return the best normalised BM25 score of each candidate, keyed by (text, item, passage start)."""
        term_ids = self._index.terms.get_indexer(_hash_bigrams(words[:-1], words[1:]))
        text_ids = np.repeat(np.arange(len(word_counts)), word_counts)
        idx = np.flatnonzero((term_ids >= 0) & (text_ids[:-1] == text_ids[1:]))
        strides = (
            idx - (np.cumsum(word_counts) - word_counts)[text_ids[idx]]
        ) // STRIDE
        max_passages = int(word_counts.max()) // STRIDE + 1
        # Passages overlap, so each term belongs to the passage starting at its stride and to the previous one.
        passages = (
            text_ids[idx] * max_passages + [strides, np.maximum(strides - 1, 0)]
        ).ravel()

        best_scores: dict[tuple[int, int, int], float] = {}
        for matched_passages, units, scores in self._index.search(
            passages, np.tile(term_ids[idx], 2), self._min_bm25_share
        ):
            for passage, item, score in zip(
                matched_passages.tolist(),
                self._item_of_unit[units].tolist(),
                scores.tolist(),
            ):
                key = (passage // max_passages, item, passage % max_passages * STRIDE)
                best_scores[key] = max(score, best_scores.get(key, 0))
        return best_scores

    def _verify(
        self, words: np.ndarray, start: int, item: int
    ) -> tuple[float, float, float]:
        """Return the combined, question and answer n-gram overlaps with the passage, padded by the item's length."""
        parts = [part[item].values.to_numpy().tolist() for part in self._parts]
        padding = sum(map(len, parts))
        context = (
            words[max(start - padding, 0) : start + 2 * STRIDE + padding]
            .view(np.int64)
            .tolist()
        )
        context_ngrams = {
            width: _runs(context, width)
            for width in {min(len(part), 3) for part in parts}
        }
        item_ngrams = [_runs(part, min(len(part), 3)) for part in parts]
        hits = [
            len(ngrams & context_ngrams[min(len(part), 3)])
            for part, ngrams in zip(parts, item_ngrams)
        ]
        return (
            sum(hits) / sum(map(len, item_ngrams)),
            hits[0] / len(item_ngrams[0]),
            hits[1] / max(len(item_ngrams[1]), 1),
        )


def _runs(words: list[int], width: int) -> set[tuple]:
    return set(zip(*(words[offset:] for offset in range(width))))


def _hash_bigrams(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first ^ first >> 32) * HASH_BASE + second


def _tokenize_and_hash(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every word and the word count of each text."""
    hashes, word_counts = zip(*map(_hash_words, iter_text_chunks(texts)))
    return np.concatenate(hashes), np.sum(word_counts, axis=0)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    char_codes, text_ids = map_characters(texts, _encode_word_char, np.uint32)
    is_word_char = char_codes > 0
    is_ideograph = char_codes >= _IDEOGRAPH_FLAG
    same_word = (
        is_word_char[:-1] & is_word_char[1:] & ~is_ideograph[:-1] & ~is_ideograph[1:]
    )
    starts = np.flatnonzero(is_word_char[1:] & ~same_word) + 1
    ends = np.flatnonzero(is_word_char[:-1] & ~same_word) + 1
    lengths = ends - starts
    offsets = np.cumsum(lengths) - lengths
    powers = np.cumprod(np.full(lengths.max(initial=0), HASH_BASE))
    weighted_codes = (
        char_codes[is_word_char]
        * powers[np.arange(lengths.sum()) - np.repeat(offsets, lengths)]
    )
    return np.add.reduceat(weighted_codes, offsets), np.bincount(
        text_ids[starts], minlength=len(texts)
    )


def _encode_word_char(character: str) -> int:
    if not character.isalnum():
        return 0
    return ord(character.casefold()[0]) + _IDEOGRAPH_FLAG * (
        unicodedata.east_asian_width(character) == "W"
    )
