"""Longest common subsequence (LCS) ratios for batches of string pairs, which Spark has no built-in function for.

Uses the seaweed combing algorithm (Tiskin, "Semi-local string comparison", 2008). One pass over a pair's
grid gives the LCS length of the shorter string with *every* substring of the longer one, so the
full and partial ratios cost about the same. Pairs of similar size are processed together as NumPy
columns. Strings of any length and script are compared without truncation.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

from swipelink.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Length bucket boundaries. Pairs in the same bucket are padded to a common size.
_SHORT_LIMITS = (32, 512, 4096)
_LONG_LIMITS = (20, 28, 40, 90, 512, 4096)
# Characters per chunk; sized to fit in the CPU cache.
_CHUNK_CHARACTERS = 1 << 17


class PackedTexts:
    """Strings packed into one contiguous code point array. Pairs are passed as two arrays of string indices."""

    def __init__(self, texts: Sequence[str]) -> None:
        self.lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.offsets = np.cumsum(self.lengths) - self.lengths
        joined = "".join(texts) + " " * int(self.lengths.max(initial=1))
        codes = (
            np.frombuffer(joined.encode("utf-32-le"), np.uint32) + 2
        )  # 0 and 1 are reserved for padding
        self.codes = codes.astype(np.min_scalar_type(codes.max()))

    def ratios(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return ``200 * LCS length / combined length`` for each pair."""
        return self._compare(left, right, _whole_ratio)

    def partial_ratios(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the best ratio of the shorter string against a same-length sliding window over the longer one.

        Windows are clipped at the string boundaries. Strings of equal length are compared in both directions.
        """
        same_length = np.flatnonzero(self.lengths[left] == self.lengths[right])
        scores = self._compare(
            np.append(left, right[same_length]),
            np.append(right, left[same_length]),
            _best_window_ratio,
        )
        scores[same_length] = np.maximum(scores[same_length], scores[len(left) :])
        return scores[: len(left)]

    def _compare(
        self, left: np.ndarray, right: np.ndarray, scorer: Callable
    ) -> np.ndarray:
        lengths = self.lengths
        swapped = lengths[left] > lengths[right]
        short = np.where(swapped, right, left)
        long = np.where(swapped, left, right)
        scores = np.where((short == long) | (lengths[long] == 0), 100.0, 0.0)
        pending = np.flatnonzero((short != long) & (lengths[short] > 0))
        bucket_ids = np.searchsorted(_SHORT_LIMITS, lengths[short[pending]]) * (
            len(_LONG_LIMITS) + 1
        )
        bucket_ids += np.searchsorted(_LONG_LIMITS, lengths[long[pending]])
        for bucket_id in np.flatnonzero(np.bincount(bucket_ids)):
            bucket = pending[bucket_ids == bucket_id]
            bucket = bucket[
                np.argsort(lengths[short[bucket]].astype(np.uint16), kind="stable")
            ]  # Reduces padding
            step = max(1, _CHUNK_CHARACTERS // lengths[long[bucket]].max())
            for chunk in np.split(bucket, range(step, len(bucket), step)):
                origins = _comb_seaweeds(
                    self._columns(short[chunk], padding=0),
                    self._columns(long[chunk], padding=1),
                )
                scores[chunk] = scorer(
                    origins, lengths[short[chunk]], lengths[long[chunk]]
                )
        return scores

    def _columns(self, indices: np.ndarray, padding: int) -> np.ndarray:
        height = self.lengths[indices].max()
        block = np.lib.stride_tricks.sliding_window_view(self.codes, height)[
            self.offsets[indices]
        ].T.copy()
        np.putmask(block, np.arange(height)[:, None] >= self.lengths[indices], padding)
        return block


def _comb_seaweeds(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Return the start position of the seaweed strand that ends at each position of the long string.

    Strands that enter from the short string's side have negative origins. The LCS length of the short
    string and ``long[l:r]`` is the number of positions in ``l:r`` whose origin is less than ``l``.
    """
    rows, width = len(short), len(long)
    strand_ids = np.arange(rows + width, dtype=np.min_scalar_type(-(rows + width)))
    strands = np.repeat(strand_ids[:, None], short.shape[1], axis=1)
    horizontal = strands[:rows]
    vertical = strands[rows:]
    short_reversed = short[::-1].copy()
    scratch = np.empty((2, *short.shape), strands.dtype)
    mismatches = np.empty(short.shape, bool)
    for shift in range(
        rows - 1, -width, -1
    ):  # Vectorize over each anti-diagonal, whose cells are independent
        start = max(0, -shift)
        stop = min(width, rows - shift)
        from_left = horizontal[start + shift : stop + shift]
        from_above = vertical[start:stop]
        # Two strands cross at a mismatch unless they have already crossed; otherwise they swap directions.
        size = stop - start
        mismatch = np.not_equal(
            short_reversed[start + shift : stop + shift],
            long[start:stop],
            out=mismatches[:size],
        )
        crossing = np.multiply(
            from_above, mismatch.view(np.int8), out=scratch[0, :size]
        )
        id_sum = np.add(from_left, from_above, out=scratch[1, :size])
        np.maximum(crossing, from_left, out=from_above)
        np.subtract(id_sum, from_above, out=from_left)
    return vertical - rows


def _whole_ratio(
    origins: np.ndarray, short_length: np.ndarray, long_length: np.ndarray
) -> np.ndarray:
    return (
        200.0
        * (origins < 0).sum(axis=0, dtype=origins.dtype)
        / (short_length + long_length)
    )


def _best_window_ratio(
    origins: np.ndarray, short_length: np.ndarray, long_length: np.ndarray
) -> np.ndarray:
    width = len(origins)
    max_short_length = int(short_length.max())
    short_length = short_length.astype(origins.dtype)
    long_length = long_length.astype(origins.dtype)
    starts = np.arange(width, dtype=origins.dtype)[:, None]
    window_lcs = np.zeros_like(origins)
    for step in range(max_short_length):
        window_lcs[: width - step] += (
            (origins[step:] < starts[: width - step]) & (step < short_length)
        ).view(np.int8)
    window_length = np.clip(long_length - starts, 0, short_length)

    # Process one row at a time, since full float64 matrices would not fit in the CPU cache.
    best = np.zeros(len(short_length))
    prefix_lcs = np.zeros_like(short_length)
    short_length_f64 = short_length.astype(float)
    for lcs, length in zip(window_lcs, window_length):
        np.maximum(best, 200.0 * lcs / (short_length_f64 + length), out=best)
    for length, extends_lcs in enumerate(origins[: max_short_length - 1] < 0, 1):
        prefix_lcs += extends_lcs
        np.maximum(
            best,
            200.0
            * (prefix_lcs * (length < short_length))
            / (short_length_f64 + length),
            out=best,
        )
    return best
