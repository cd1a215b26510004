"""Threshold retrieval by block-max WAND (Ding and Suel, "Faster top-k document retrieval using block-max indexes").

The search is vectorized across all queries in a slice, so each iteration is a few array operations over all cursors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

from swipelink.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

BLOCK_POSTINGS = 16
# Tolerance for upper-bound comparisons, so that rounding error never prunes a document that meets the threshold.
_EPSILON = 1e-7


class BlockMaxIndex:
    """An inverted index of ``(term, doc_id, impact)`` postings, with the maximum impact per list and per block.

    Document ids are zero-based. A query's score for a document is the sum of the impacts of their shared terms.
    All posting lists are stored in one array, sorted by the key ``term * stride + doc_id``. Each list ends with a
    separate block holding a sentinel id greater than all others, where exhausted cursors stop.
    """

    def __init__(
        self, terms: np.ndarray, doc_ids: np.ndarray, impacts: np.ndarray
    ) -> None:
        vocab, term_ids = np.unique(terms, return_inverse=True)
        self.terms = pd.Index(vocab)
        self._beyond = int(doc_ids.max(initial=-1)) + 1
        self._stride = self._beyond + 1
        list_keys = np.arange(len(vocab)) * self._stride
        keys = np.concatenate(
            [term_ids * self._stride + doc_ids, list_keys + self._beyond]
        )
        order = np.argsort(keys)
        self._keys = keys[order]
        self._impacts = np.pad(impacts, (0, len(vocab)))[order]

        self._list_starts = np.searchsorted(self._keys, list_keys)
        self._list_max = np.maximum.reduceat(self._impacts, self._list_starts)
        offsets = np.arange(len(keys)) - self._list_starts[self._keys // self._stride]
        block_starts = np.flatnonzero(
            (offsets % BLOCK_POSTINGS == 0)
            | (self._keys % self._stride == self._beyond)
        )
        self._block_max = np.maximum.reduceat(self._impacts, block_starts)
        self._block_last = np.maximum.reduceat(self._keys, block_starts)

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield ``(query_ids, doc_ids, scores)`` batches for scores of at least ``threshold``, which must be positive.

        Queries are given as pairs of a query id and an index into :attr:`terms`. Duplicate pairs count once.
        """
        query_ids, term_ids = np.divmod(
            pd.unique(query_ids * len(self.terms) + term_ids), max(len(self.terms), 1)
        )
        doc_ids = self._keys[self._list_starts[term_ids]] % self._stride
        while len(query_ids):
            order = np.argsort(query_ids * self._stride + doc_ids)
            query_ids = query_ids[order]
            term_ids = term_ids[order]
            doc_ids = doc_ids[order]
            is_first = np.diff(query_ids, prepend=-1) != 0
            starts = np.flatnonzero(is_first)
            cursor_queries = np.cumsum(is_first) - 1

            # The pivot is the first document at which the cumulative per-list upper bounds reach the threshold.
            upper_bounds = np.concatenate([[0], np.cumsum(self._list_max[term_ids])])
            meets_threshold = (
                upper_bounds[1:] - upper_bounds[starts][cursor_queries]
                >= threshold - _EPSILON
            )
            pivots = np.minimum.reduceat(
                np.where(meets_threshold, doc_ids, self._beyond), starts
            )
            has_pivot = (pivots < self._beyond)[cursor_queries]
            active = np.flatnonzero(has_pivot & (doc_ids <= pivots[cursor_queries]))
            active_queries = cursor_queries[active]
            pivot_keys = term_ids[active] * self._stride + pivots[active_queries]

            # Score the pivot only if the sum of its block maxima also reaches the threshold.
            blocks = np.searchsorted(self._block_last, pivot_keys)
            is_candidate = (
                np.bincount(active_queries, self._block_max[blocks], len(starts))
                >= threshold - _EPSILON
            )
            scores = np.bincount(
                active_queries[is_candidate[active_queries]],
                self._impacts_at(pivot_keys[is_candidate[active_queries]]),
                len(starts),
            )
            hits = np.flatnonzero(scores >= threshold)
            yield query_ids[starts[hits]], pivots[hits], scores[hits]

            # Otherwise skip ahead: no document can qualify until one of those blocks ends or another cursor is reached.
            targets = np.minimum.reduceat(
                np.where(doc_ids > pivots[cursor_queries], doc_ids, self._beyond),
                starts,
            )
            np.minimum.at(
                targets, active_queries, self._block_last[blocks] % self._stride + 1
            )
            targets[is_candidate] = pivots[is_candidate] + 1
            next_positions = np.searchsorted(
                self._keys, term_ids[active] * self._stride + targets[active_queries]
            )
            doc_ids[active] = self._keys[next_positions] % self._stride
            remaining = np.flatnonzero(has_pivot & (doc_ids < self._beyond))
            query_ids = query_ids[remaining]
            term_ids = term_ids[remaining]
            doc_ids = doc_ids[remaining]

    def _impacts_at(self, keys: np.ndarray) -> np.ndarray:
        positions = np.searchsorted(self._keys, keys)
        return np.where(self._keys[positions] == keys, self._impacts[positions], 0)
