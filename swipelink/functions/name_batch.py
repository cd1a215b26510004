"""Similarity scores and cheap upper bounds for name pairs within one Arrow batch."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa

from swipelink.functions.subsequence import PackedTexts
from swipelink.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Characters are hashed into this many classes for the upper bounds; A-Z and space map to distinct classes.
_NUM_CHAR_CLASSES = 32
_WORD_BITS = 64
# Pairs per prefilter batch; sized to fit in the CPU cache.
_PREFILTER_BATCH_SIZE = 1 << 15
# Bounds are computed in float32, whose rounding error is well below this tolerance.
_EPSILON = 1e-3


def weighted_score(weights: Sequence, token_set, token_sort, partial):
    """Return the weighted sum of scalars, arrays or columns. Sum order is fixed, as thresholds use unrounded scores."""
    return (token_set * weights[0] + token_sort * weights[1]) + partial * weights[2]


def factorize_pairs(
    a: pa.Array, b: pa.Array
) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Return the distinct strings of two arrays and each array's indices into them. Nulls become empty strings."""
    encoded = pa.concat_arrays([a, b]).fill_null("").dictionary_encode()
    indices = encoded.indices.to_numpy().astype(np.intp)
    return (
        encoded.dictionary.to_numpy(zero_copy_only=False).tolist(),
        indices[: len(a)],
        indices[len(a) :],
    )


def distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deduplicate index pairs, returning the distinct pairs and the inverse indices that reconstruct the input."""
    inverse, pairs = pd.factorize(left << 32 | right)
    return pairs >> 32, pairs & 0xFFFFFFFF, inverse


class TokenizedNames:
    """Distinct names, each tokenized once. Pairs are passed as two arrays of indices into the names."""

    def __init__(self, names: Sequence[str]) -> None:
        word_lists = list(map(sorted, map(str.split, names)))
        self.as_written = PackedTexts(names)
        self.in_word_order = PackedTexts(list(map(" ".join, word_lists)))
        self.word_sets = np.fromiter(map(frozenset, word_lists), object, len(names))
        self.word_counts = np.fromiter(map(len, self.word_sets), np.int64, len(names))
        # A name is "plain" if it has at least one word and no duplicate words.
        self.plain = (self.word_counts > 0) & (
            self.word_counts == np.fromiter(map(len, word_lists), np.int64)
        )

    def token_set_differs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Flag pairs where token-set may differ from token-sort: all except identical or word-disjoint plain names."""
        disjoint = np.fromiter(
            map(frozenset.isdisjoint, self.word_sets[left], self.word_sets[right]),
            bool,
            len(left),
        )
        return ~((disjoint | (left == right)) & self.plain[left] & self.plain[right])

    def similarities(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the token-set, token-sort and partial ratios, computed once per distinct pair."""
        left, right, inverse = distinct_pairs(left, right)
        token_sort = self.in_word_order.ratios(left, right)
        token_set = token_sort.copy()
        differs = self.token_set_differs(left, right)
        token_set[differs] = _token_set_ratios(
            self.word_sets[left[differs]], self.word_sets[right[differs]]
        )
        return (
            token_set[inverse],
            token_sort[inverse],
            self.as_written.partial_ratios(left, right)[inverse],
        )

    def scores(
        self, left: np.ndarray, right: np.ndarray, weights: Sequence[float]
    ) -> np.ndarray:
        """Return weighted name scores. If only token-sort is weighted, as for sites, skip the other two ratios."""
        if not (weights[0] or weights[2]):
            left, right, inverse = distinct_pairs(left, right)
            return self.in_word_order.ratios(left, right)[inverse] * weights[1]
        return weighted_score(weights, *self.similarities(left, right))


def _token_set_ratios(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    scores = np.zeros(len(left))
    pending, shared_lengths, reordered = [], [], []
    for index, (a, b) in enumerate(zip(left, right)):
        if a <= b or b <= a:
            scores[index] = 100.0 if a and b else 0.0
            continue
        shared = sorted(a & b)
        pending.append(index)
        shared_lengths.append(len(" ".join(shared)))
        reordered += " ".join(shared + sorted(a - b)), " ".join(shared + sorted(b - a))
    texts = PackedTexts(reordered)
    left_idx = np.arange(0, len(reordered), 2)
    shared_len = np.array(shared_lengths)
    min_len = texts.lengths.reshape(-1, 2).min(axis=1)
    scores[pending] = np.maximum(
        texts.ratios(left_idx, left_idx + 1),
        200.0 * shared_len / (shared_len + min_len),
    )
    return scores


class ScorePrefilter:
    """Prune about 99% of non-matching pairs using upper bounds that are much cheaper than the full name score.

    The first bound counts the characters that two names share, using one bitmask per name. For pairs that
    pass it, the second also accounts for character order (Hyyrö, "Bit-parallel LCS-length
    computation revisited", 2004). Characters that do not fit in the masks are assumed to match, so a bound never
    underestimates the score and no pair that could reach the minimum score is pruned.
    """

    def __init__(self, names: TokenizedNames) -> None:
        texts = names.in_word_order
        count = len(names.plain)
        self.names = names
        self.lengths = texts.lengths
        self.offsets = texts.offsets
        self.classes = (texts.codes % _NUM_CHAR_CLASSES).astype(np.uint8)
        cells, positions = _char_class_indices(texts)
        self.positions = _build_bitsets(
            cells[positions < _WORD_BITS],
            positions[positions < _WORD_BITS],
            count * _NUM_CHAR_CLASSES,
        )
        self.beyond = np.maximum(texts.lengths - _WORD_BITS, 0)

        # The original and token-sorted forms can differ in whitespace, so the character counts must cover both.
        histograms = (
            np.bincount(idx, minlength=count * _NUM_CHAR_CLASSES)
            for idx in (cells, _char_class_indices(names.as_written)[0])
        )
        char_counts = np.maximum(*histograms).reshape(count, _NUM_CHAR_CLASSES)
        self.letters = (
            np.packbits(np.hstack([char_counts > 0, char_counts > 1]), axis=1)
            .view(np.uint64)
            .ravel()
        )
        self.unmarked = (
            char_counts.sum(axis=1) - np.bitwise_count(self.letters)
        ).astype(np.float32)

        # Two names can share a word only if both hashed masks overlap. Non-plain names have all bits set.
        hashes = np.fromiter(map(hash, chain.from_iterable(names.word_sets)), np.int64)
        name_idx = np.repeat(np.arange(count), names.word_counts)
        masks = (
            _build_bitsets(name_idx, part % _WORD_BITS, count)
            for part in (hashes, hashes // _WORD_BITS)
        )
        self.word_masks = [np.where(names.plain, mask, ~np.uint64(0)) for mask in masks]
        self.shortest = texts.lengths.astype(np.float32)
        self.shortest[~names.plain] = [
            len(" ".join(words)) for words in names.word_sets[~names.plain]
        ]

    def in_reach(
        self,
        left: np.ndarray,
        right: np.ndarray,
        weights: Sequence[float],
        floor: float,
    ) -> list[np.ndarray]:
        """Return the indices, upper bounds and rough score estimates of the pairs that may score at least ``floor``."""
        results = []
        for start in range(0, len(left), _PREFILTER_BATCH_SIZE):
            batch = slice(start, start + _PREFILTER_BATCH_SIZE)
            candidates, *estimates = self._in_reach(
                left[batch], right[batch], weights, floor
            )
            results.append((candidates + start, *estimates))
        return [np.concatenate(parts) for parts in zip(*results)]

    def _in_reach(
        self,
        left: np.ndarray,
        right: np.ndarray,
        weights: Sequence[float],
        floor: float,
    ) -> tuple:
        overlap = np.bitwise_count(
            self.letters[left] & self.letters[right]
        ) + np.float32(_EPSILON)
        overlap += np.minimum(self.unmarked[left], self.unmarked[right])
        length_a = self.shortest[left]
        length_b = self.shortest[right]
        token_sort = 200 * overlap / (length_a + length_b + _EPSILON)
        partial = np.maximum(
            200 * overlap / (overlap + np.minimum(length_a, length_b)), token_sort
        )
        may_share_word = self.word_masks[0][left] & self.word_masks[0][right] != 0
        candidates = np.flatnonzero(
            weighted_score(
                weights,
                np.where(may_share_word, partial, token_sort),
                token_sort,
                partial,
            )
            + _EPSILON
            >= floor
        )

        left = left[candidates]
        right = right[candidates]
        partial = partial[candidates]
        a, b, inverse = distinct_pairs(left, right)
        may_share_word = np.all([mask[a] & mask[b] for mask in self.word_masks], axis=0)
        may_share_word[may_share_word] = self.names.token_set_differs(
            a[may_share_word], b[may_share_word]
        )
        may_share_word, prefix_lcs, overflow = (
            values[inverse] for values in (may_share_word, *self._in_order(a, b))
        )
        scale = 200 / (self.lengths[left] + self.lengths[right] + _EPSILON)
        token_sort = np.minimum(
            token_sort[candidates], (prefix_lcs + overflow + _EPSILON) * scale
        )
        upper_bounds = (
            weighted_score(
                weights,
                np.where(may_share_word, partial, token_sort),
                token_sort,
                partial,
            )
            + _EPSILON
        )
        is_candidate = upper_bounds >= floor
        return (
            candidates[is_candidate],
            upper_bounds[is_candidate],
            (prefix_lcs * scale)[is_candidate],
        )

    def _in_order(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the LCS length of the prefixes that fit in a machine word, and the number of remaining characters."""
        steps = np.minimum(self.lengths[right], _WORD_BITS).astype(np.uint8)
        order = np.argsort(steps, kind="stable")
        mask_offsets = left[order] * _NUM_CHAR_CLASSES
        offsets = self.offsets[right[order]]
        state = np.full(len(order), ~np.uint64(0))
        for step, num_done in enumerate(np.cumsum(np.bincount(steps))[:-1]):
            active = state[num_done:]
            matched = active & self.positions.take(
                mask_offsets[num_done:] + self.classes[step:].take(offsets[num_done:])
            )
            np.bitwise_or(active + matched, active - matched, out=active)
        prefix_lcs = np.empty(len(order), np.uint8)
        prefix_lcs[order] = np.bitwise_count(~state)
        return prefix_lcs, self.beyond[left] + self.beyond[right]


def _char_class_indices(texts: PackedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return each character's flat index into a (string, character class) matrix, and its position in its string."""
    text_idx = np.repeat(np.arange(len(texts.lengths)), texts.lengths)
    return (
        text_idx * _NUM_CHAR_CLASSES + texts.codes[: len(text_idx)] % _NUM_CHAR_CLASSES,
        np.arange(len(text_idx)) - texts.offsets[text_idx],
    )


def _build_bitsets(index: np.ndarray, bit: np.ndarray, size: int) -> np.ndarray:
    bitsets = np.zeros(size, np.uint64)
    np.bitwise_or.at(bitsets, index, np.uint64(1) << bit.astype(np.uint64))
    return bitsets
