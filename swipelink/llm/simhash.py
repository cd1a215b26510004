"""SimHash near-duplicate detection (Manku, Jain and Das Sarma, "Detecting near-duplicates for web crawling", 2007).

The search is exact and shuffles only fingerprints. They are deduplicated, then bucketed so that any two within the
Hamming radius share a bucket, and each bucket is compared using bit slicing. Large buckets are split into tiles of
bounded size, and each tile emits a spanning forest instead of every matching pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    explode_outer,
    greatest,
    least,
    lit,
    lower,
    lpad,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    xxhash64,
)

from swipelink.llm.bit_slices import find_pairs_within_radius
from swipelink.llm.frames import document_key, pack_row, unpack_row
from swipelink.llm.texts import (
    SHORT_SLICE_BYTES,
    iter_text_chunks,
    to_list_array,
    apply_text_kernel,
    iter_weighted_slices,
    split_words,
)
from swipelink.operators.components import label_components
from swipelink.operators.joins import broadcast_if_small, lookup_join
from swipelink.operators.ranking import top_n_per_group
from swipelink.shipping import register_pickle_by_value
from swipelink.workspace import materialize_to_parquet

register_pickle_by_value(__name__)

SEED = 42
# Large buckets are split into parts of about this many fingerprints. Each tile holds two parts.
PART_SIZE = 2048
_FINGERPRINT_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class SimHash:
    """SimHash over ``shingle_words``-word shingles. Fingerprints match if their Hamming distance is at most ``radius``.

    Attributes:
        key_blocks: Number of blocks per bucket key. The 64 bits are split into ``radius + key_blocks`` blocks, so
            matching fingerprints agree on at least ``key_blocks``. Each combination of that many blocks is a bucket
            key. Higher values give smaller buckets and a larger shuffle without changing the result. The default
            produces ten keys of about 26 bits.
    """

    shingle_words: int = 3
    radius: int = 3
    key_blocks: int = 2

    def fingerprint(self, text: Column | str) -> Column:
        """Compute a 64-bit fingerprint whose bits are those set in over half of the shingles' XXH64 hashes.

        ASCII letters are lowercased, and every occurrence of a shingle counts. A text shorter than the shingle size
        is treated as a single shingle, and a text with no words has fingerprint 0.
        """
        return apply_text_kernel(
            partial(_compute_fingerprints, width=self.shingle_words),
            "long",
            text,
            SHORT_SLICE_BYTES,
        )

    def key_masks(self) -> list[int]:
        blocks = np.array_split(
            np.uint64(1) << np.arange(64, dtype=np.uint64),
            self.radius + self.key_blocks,
        )
        return [
            int(np.concatenate(subset).sum().view(np.int64))
            for subset in combinations(blocks, self.key_blocks)
        ]


def group_near_duplicates(
    documents: DataFrame,
    method: SimHash = SimHash(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's ID, hex ``fingerprint`` and ``component_id``, the smallest ID in its connected component.

    Null and empty texts have fingerprint 0, which is matched like any other. Rows with a null ID are also grouped,
    and a component with only null IDs has a null ``component_id``. All other columns are dropped.
    """
    fingerprints = materialize_to_parquet(
        documents.select(
            col(doc_id).alias("member"), method.fingerprint(text).alias("bits")
        )
    )
    return lookup_join(
        fingerprints, _find_component_representatives(fingerprints, method), ["bits"]
    ).select(
        col("member").alias(doc_id),
        lower(lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        col("first").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    method: SimHash = SimHash(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the smallest ID (nulls last), unchanged, from each :func:`group_near_duplicates` group.

    Identical rows are also deduplicated. Texts are shuffled once, and only if there are too many rows to drop for a
    broadcast join.
    """
    member_key = struct(
        col(doc_id).isNull().alias("no_id"), document_key(doc_id, text).alias("key")
    )
    fingerprints = materialize_to_parquet(
        documents.select(
            member_key.alias("member"), method.fingerprint(text).alias("bits")
        )
    )
    members_df = lookup_join(
        fingerprints.groupBy("bits", "member").count(),
        _find_component_representatives(fingerprints, method),
        ["bits"],
    )
    duplicates_df = members_df.filter("member != first OR count > 1").selectExpr(
        "member", "member = first AS stays"
    )
    duplicates_df = broadcast_if_small(duplicates_df)
    packed_df = pack_row(documents, member=member_key)
    deduplicated_df = packed_df.join(duplicates_df, "member", "left_anti")
    repeated_representatives_df = duplicates_df.filter("stays")
    if not repeated_representatives_df.isEmpty():
        deduplicated_df = deduplicated_df.union(
            top_n_per_group(
                packed_df.join(repeated_representatives_df, "member", "left_semi"),
                ["member"],
                ["member.no_id"],
            )
        )
    return unpack_row(deduplicated_df)


def link_fingerprints(
    fingerprints: DataFrame, method: SimHash = SimHash()
) -> DataFrame:
    """Return edges ``(a, b)`` over distinct ``bits`` that give the same components as all pairs within the radius."""
    bucket_keys = array(*(col("bits").bitwiseAND(mask) for mask in method.key_masks()))
    keyed_df = fingerprints.select(
        "bits", posexplode(bucket_keys).alias("table", "key")
    )
    part_counts_df = keyed_df.groupBy("table", "key").agg(
        ceil(count("*") / PART_SIZE).alias("parts")
    )
    bucketed_df = keyed_df.join(
        broadcast_if_small(part_counts_df.filter("parts > 2")), ["table", "key"], "left"
    )

    # Each pair of parts forms one tile. Unsplit buckets have a null part count and form a single tile.
    part_id = pmod(xxhash64("bits"), "parts")
    replicated_df = bucketed_df.withColumn(
        "step", explode_outer(sequence(lit(1), col("parts") - 1))
    )
    other_part_id = (part_id + col("step")) % col("parts")
    tile_groups = replicated_df.groupBy(
        "table", "key", least(part_id, other_part_id), greatest(part_id, other_part_id)
    )
    tiles_df = (
        tile_groups.agg(collect_list("bits").alias("tile"))
        .select("tile")
        .filter(size("tile") > 1)
    )
    return tiles_df.mapInArrow(
        partial(_find_spanning_edges, radius=method.radius), "a long, b long"
    ).distinct()


def _find_component_representatives(
    fingerprints: DataFrame, method: SimHash
) -> DataFrame:
    """Map each distinct ``bits`` value to ``first``, the smallest ``member`` in its connected component."""
    distinct_df = materialize_to_parquet(
        fingerprints.groupBy("bits").agg(F.min("member").alias("member"))
    )
    components_df = materialize_to_parquet(
        label_components(distinct_df, "bits", link_fingerprints(distinct_df, method))
    )
    representatives_df = components_df.groupBy("component").agg(
        F.min("member").alias("first")
    )
    return lookup_join(components_df, representatives_df, ["component"]).select(
        "bits", "first"
    )


def _compute_fingerprints(texts: pa.Array, width: int) -> pa.Array:
    net_votes = sum(
        _sum_bit_votes(words, doc_indices, len(texts), width)
        for words, doc_indices in _iter_word_chunks(texts, width)
    )
    return pa.array(
        np.packbits(net_votes > 0, axis=1, bitorder="little").view("<i8").ravel()
    )


def _iter_word_chunks(
    texts: pa.Array, width: int
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield lowercased words and their document indices. Long texts are chunked with ``width - 1`` words of overlap."""
    if len(texts) != 1:
        yield split_words(pc.ascii_lower(texts))
        return
    words, has_shingle = texts[:0], False
    for chunk in iter_text_chunks(texts):
        words = pa.concat_arrays([words, split_words(pc.ascii_lower(chunk))[0]])
        if len(words) >= width:
            yield words, np.zeros(len(words), np.int64)
            words = words[len(words) - width + 1 :]
            has_shingle = True
    if not has_shingle:
        yield words, np.zeros(len(words), np.int64)


def _sum_bit_votes(
    words: pa.Array, doc_indices: np.ndarray, num_docs: int, width: int
) -> np.ndarray:
    """Sum the votes per document and bit: +1 for each shingle hash with the bit set, and -1 for each without."""
    joined_bytes = pc.binary_join(
        to_list_array(words.cast(pa.binary()), [len(words)]), b" "
    )[0].as_py()
    lengths = pc.binary_length(words).to_numpy()
    starts = np.cumsum(lengths + 1) - lengths - 1
    word_counts = np.bincount(doc_indices, minlength=num_docs)
    doc_ends = np.cumsum(word_counts)
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - width + 1, 1), 0
    )
    first_word = np.flatnonzero(
        np.arange(len(words)) < (doc_ends - word_counts + shingle_counts)[doc_indices]
    )
    last_word = np.minimum(first_word + width, doc_ends[doc_indices[first_word]]) - 1

    spans = zip(
        memoryview(starts[first_word]),
        memoryview(starts[last_word] + lengths[last_word]),
    )
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined_bytes[start:end], SEED) for start, end in spans),
        "<u8",
        len(first_word),
    )
    hash_bytes = np.ascontiguousarray(hashes.view(np.uint8).reshape(-1, 8).T)
    non_empty_docs = np.flatnonzero(shingle_counts)
    offsets = (np.cumsum(shingle_counts) - shingle_counts)[non_empty_docs]
    votes = np.zeros((num_docs, 64), np.int32)
    for bit in range(64):
        votes[non_empty_docs, bit] = np.add.reduceat(
            hash_bytes[bit // 8] >> bit % 8 & 1, offsets, dtype=np.int32
        )
    return 2 * votes - shingle_counts[:, None]


def _find_spanning_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tile_sizes = pc.list_value_length(batch["tile"]).to_numpy()
        for row_slice in iter_weighted_slices(tile_sizes, _FINGERPRINT_BATCH_SIZE):
            fingerprints = batch["tile"][row_slice].flatten().to_numpy()
            roots = np.arange(len(fingerprints))
            for pairs in find_pairs_within_radius(
                fingerprints.view(np.uint64),
                np.repeat(np.cumsum(tile_sizes[row_slice]), tile_sizes[row_slice]),
                radius,
            ):
                _union_groups(roots, *pairs)
            non_roots = np.flatnonzero(roots != np.arange(len(fingerprints)))
            yield pa.record_batch(
                {"a": fingerprints[roots[non_roots]], "b": fingerprints[non_roots]}
            )


def _union_groups(parents: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge each pair's sets in place (union-find). ``parents`` maps every index to the smallest index in its set."""
    while (is_disjoint := parents[a] != parents[b]).any():
        a = parents[a[is_disjoint]]
        b = parents[b[is_disjoint]]
        np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := parents[parents]) != parents).any():
            parents[:] = grandparents
