"""Upper bounds on the name score for all pairs from two sets of names, computed as a matrix."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

import numpy as np

from swipelink.functions.name_batch import ScorePrefilter, weighted_score
from swipelink.functions.subsequence import PackedTexts
from swipelink.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Matrix cells per chunk, counting each row once per word; sized to fit in the CPU cache.
_PIECE_CELLS = 1 << 17
# Number of leading characters used in the subsequence comparison. The rest are assumed to match.
_PREFIX_LENGTH = 32
# Characters are hashed into this many classes. Collisions can only raise an upper bound.
_NUM_CHAR_CLASSES = 32
# Bounds are computed in float32, whose relative error is well below this tolerance.
_EPSILON = 1e-5


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges given by start and length, returning each element's range index and absolute position."""
    range_idx = np.repeat(np.arange(len(counts)), counts)
    return range_idx, np.arange(len(range_idx)) + np.repeat(
        starts + counts - np.cumsum(counts), counts
    )


class UpperBoundTable:
    """Matrix form of the :class:`ScorePrefilter` upper bounds, for names that share most of their candidates.

    A name's bitmasks are loaded once per row or column rather than once per pair. The bound also uses the length
    of shared words, so a common title or first name is not treated as a potential full match.
    """

    def __init__(self, prefilter: ScorePrefilter, weights: Sequence[float]) -> None:
        self.screen = prefilter
        self.weights = [weight * (1 + _EPSILON) for weight in weights]
        words = list(chain.from_iterable(prefilter.names.word_sets))
        self.word_hashes, self.word_lengths = (
            np.fromiter(map(func, words), np.int64) for func in (hash, len)
        )
        self.word_counts = prefilter.names.word_counts
        self.first_word = np.cumsum(self.word_counts) - self.word_counts
        self.as_written, self.in_word_order = map(
            _PrefixMasks, (prefilter.names.as_written, prefilter.names.in_word_order)
        )

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a matrix of score upper bounds with one row per left name and one column per right name."""
        left, inverse = np.unique(left, return_inverse=True)
        step = max(1, _PIECE_CELLS // max(len(left), self.word_counts[left].sum()))
        return np.hstack(
            [self._piece(left, right[i : i + step]) for i in range(0, len(right), step)]
        )[inverse]

    def _piece(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        prefilter = self.screen
        overlap = np.minimum.outer(prefilter.unmarked[left], prefilter.unmarked[right])
        overlap += np.bitwise_count(
            np.bitwise_and.outer(prefilter.letters[left], prefilter.letters[right])
        )
        length_a = prefilter.shortest[left]
        length_b = prefilter.shortest[right]
        total_len = np.add.outer(np.maximum(length_a, 1), length_b)
        min_len = np.minimum.outer(length_a, length_b)

        # For names with no shared words, this bounds token-set as well as token-sort.
        token_sort = (
            200
            * np.minimum(overlap, self.in_word_order.in_order(left, right))
            / total_len
        )
        lcs_bound = np.minimum(overlap, self.as_written.in_order(left, right))
        partial = 200 * lcs_bound / np.maximum(lcs_bound + min_len, 1)
        both_empty = np.ix_(length_a == 0, length_b == 0)
        token_sort[both_empty] = partial[both_empty] = 100
        upper_bounds = weighted_score(self.weights, token_sort, token_sort, partial)

        cells, shared_len = self._shared_words(left, right)
        token_set = 200 * np.maximum(
            overlap[cells] / total_len[cells],
            shared_len / (shared_len + min_len[cells]),
        )
        upper_bounds[cells] = weighted_score(
            self.weights, token_set, token_sort[cells], partial[cells]
        )
        return upper_bounds

    def _shared_words(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[tuple[np.ndarray, ...], np.ndarray]:
        """Return the matrix indices of pairs that share words, and the length of those words joined by spaces."""
        (row, a), (column, b) = (
            expand_ranges(self.first_word[side], self.word_counts[side])
            for side in (left, right)
        )
        order = np.argsort(self.word_hashes[a])
        left_hashes = self.word_hashes[a[order]]
        right_hashes = self.word_hashes[b]
        starts = np.searchsorted(left_hashes, right_hashes)
        word_idx, match_idx = expand_ranges(
            starts, np.searchsorted(left_hashes, right_hashes, "right") - starts
        )
        cells, inverse = np.unique(
            row[order[match_idx]] * len(right) + column[word_idx], return_inverse=True
        )
        return (
            np.divmod(cells, len(right)),
            np.bincount(inverse, self.word_lengths[b[word_idx]] + 1) - 1,
        )


class _PrefixMasks:
    """String prefixes encoded as character classes, with one position bitmask per class."""

    def __init__(self, texts: PackedTexts) -> None:
        self.lengths = np.minimum(texts.lengths, _PREFIX_LENGTH)
        self.rest = (texts.lengths - self.lengths).astype(np.float32)
        self.classes = np.zeros((_PREFIX_LENGTH, len(self.lengths)), np.uint8)
        self.places = np.zeros((_NUM_CHAR_CLASSES, len(self.lengths)), np.uint32)
        for position, classes in enumerate(self.classes):
            text_idx = np.flatnonzero(self.lengths > position)
            classes[text_idx] = (
                texts.codes[texts.offsets[text_idx] + position] % _NUM_CHAR_CLASSES
            )
            self.places[classes[text_idx], text_idx] |= 1 << position

    def in_order(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a matrix of LCS length upper bounds, applying the prefilter's bit-parallel algorithm to whole rows."""
        order = np.argsort(self.lengths[left])
        masks = self.places.take(right, axis=1)
        state = np.full((len(left), len(right)), ~np.uint32(0))
        for classes, num_done in zip(
            self.classes[:, left[order]],
            np.cumsum(np.bincount(self.lengths[left]))[:-1],
        ):
            active = state[num_done:]
            matched = active & masks.take(classes[num_done:], axis=0)
            np.bitwise_or(active + matched, active - matched, out=active)
        return np.bitwise_count(~state)[np.argsort(order)] + np.add.outer(
            self.rest[left], self.rest[right]
        )
