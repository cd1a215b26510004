import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from swipelink.llm import simhash
from swipelink.llm.bit_slices import find_pairs_within_radius
from swipelink.llm.simhash import (
    SimHash,
    drop_near_duplicates,
    group_near_duplicates,
    link_fingerprints,
)
from tests.helpers import rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    as_dicts,
    clashes_survive,
    make_documents,
    prose,
    with_conflicting_columns,
    words_of,
)


def plain_fingerprint(text):
    words = words_of(text, lower=True)
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(shingle_hash >> bit & 1 for shingle_hash in hashes) > len(hashes))
        << bit
        for bit in range(64)
    )


def components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b]:
            merged = groups[a] | groups[b]
            groups |= dict.fromkeys(merged, merged)
    return groups


def make_clustered_fingerprints(count, n_clusters, max_flips, among=64):
    rng = random.Random(count)
    centres = [rng.getrandbits(64) for _ in range(n_clusters)]
    noise_masks = (
        sum(1 << bit for bit in rng.sample(range(among), rng.randint(0, max_flips)))
        for _ in range(count)
    )
    return [rng.choice(centres) ^ mask for mask in noise_masks]


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 9])
def test_bit_slices_find_exactly_the_pairs_within_radius_per_bucket(radius):
    bucket_sizes = np.array([1, 2, 61, 64, 1, 200, 3])
    fingerprints = make_clustered_fingerprints(int(bucket_sizes.sum()), 3, 6)
    bucket_ends = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
    result = [
        pair
        for batch in find_pairs_within_radius(
            np.array(fingerprints, np.uint64), bucket_ends, radius
        )
        for pair in zip(*batch)
    ]
    pairs = combinations(range(len(fingerprints)), 2)
    assert sorted(result) == [
        (i, j)
        for i, j in pairs
        if j < bucket_ends[i]
        and (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]


@pytest.mark.parametrize("key_blocks", [1, 2])
def test_tiling_skewed_buckets_preserves_connected_components(
    spark, monkeypatch, key_blocks
):
    monkeypatch.setattr(simhash, "PART_SIZE", 40)
    fingerprints = (
        np.unique(
            np.array(make_clustered_fingerprints(700, 2, 10, among=24), np.uint64)
        )
        .view(np.int64)
        .tolist()
    )
    df = spark.createDataFrame([(bits,) for bits in fingerprints], "bits long")
    edges = rows(link_fingerprints(df, SimHash(key_blocks=key_blocks)))
    expected_edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= 3
    ]
    assert components(fingerprints, edges) == components(fingerprints, expected_edges)


def test_near_duplicate_groups_match_brute_force(spark):
    originals = [prose(seed, 600) for seed in range(6)]
    edited = [
        f"{text} {prose(extra_words, extra_words)}"
        for text in originals
        for extra_words in (1, 3, 8, 15, 30)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "A b",
        "a B",
        "a b c d",
        *edited,
        *originals,
        originals[0].upper(),
    ]
    fingerprints = list(map(plain_fingerprint, texts))
    ids = range(len(texts))
    groups = components(
        ids,
        [
            (a, b)
            for a, b in combinations(ids, 2)
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
        ],
    )
    assert any(
        len({fingerprints[member] for member in group}) > 1 for group in groups.values()
    )
    expected = {
        (doc_id, f"{fingerprints[doc_id]:016x}", min(groups[doc_id])): 1
        for doc_id in ids
    }
    assert (
        rows(
            group_near_duplicates(
                with_conflicting_columns(make_documents(spark, texts), "fingerprint")
            )
        )
        == expected
    )


def test_handles_null_ids_duplicate_ids_and_long_texts(spark):
    long_text = prose(1, 200_000)
    same_prefix_text = f"{prose(1, 20_000)} {prose(2, 180_000)}"
    records = [
        (None, "a b c"),
        (5, "a b c"),
        (5, "a b c"),
        (None, "x y z"),
        (None, "x y z"),
        (7, None),
        (6, ""),
    ]
    records += [(9, long_text), (8, f"{long_text} more"), (10, same_prefix_text)]
    docs = with_conflicting_columns(
        make_documents(
            spark, [{"doc_id": doc_id, "text": text} for doc_id, text in records]
        )
    )
    assert rows(group_near_duplicates(docs), "doc_id", "component_id") == {
        (None, 5): 1,
        (5, 5): 2,
        (None, None): 2,
        (7, 6): 1,
        (6, 6): 1,
        (9, 8): 1,
        (8, 8): 1,
        (10, 10): 1,
    }
    deduplicated = as_dicts(drop_near_duplicates(docs))
    assert sorted(row["doc_id"] or 0 for row in deduplicated) == [0, 5, 6, 8, 10]
    assert all(
        list(row) == docs.columns and clashes_survive(row) for row in deduplicated
    )


def test_handles_empty_input(spark):
    assert group_near_duplicates(make_documents(spark, [])).isEmpty()
