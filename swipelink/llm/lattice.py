"""Compute string probabilities under a unigram subword model, marginalised over all segmentations."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from swipelink.llm.texts import to_list_array, iter_timestep_indices
from swipelink.shipping import register_pickle_by_value

register_pickle_by_value(__name__)


class PieceTrie:
    """A trie for batch matching of subword pieces. Every byte must be a piece, so that any string can be segmented."""

    def __init__(self, pieces: Sequence[bytes]) -> None:
        edge_to_node: dict[int, int] = {}
        terminal_nodes = []
        for piece in pieces:
            node = -1
            for byte in piece:
                node = edge_to_node.setdefault(node * 256 + byte, len(edge_to_node))
            terminal_nodes.append(node)
        self._edges = pd.Index(list(edge_to_node))
        self._piece_of_node = np.full(len(edge_to_node), -1, np.int32)
        self._piece_of_node[terminal_nodes] = np.arange(len(pieces))

    def lattice(self, strings: pa.Array) -> Lattice:
        """Build the segmentation lattices for ``strings``, which must all be non-empty."""
        lengths = pc.binary_length(strings).to_numpy()
        concatenated = pc.binary_join(
            to_list_array(strings.cast(pa.binary()), [len(strings)]), b""
        )[0].as_py()
        data = np.frombuffer(concatenated, np.uint8)
        is_last = np.zeros(len(data), bool)
        is_last[np.cumsum(lengths) - 1] = True

        pieces_by_end = []
        idx = np.arange(len(data))
        nodes = np.full(len(data), -1)
        while len(idx):
            nodes = self._edges.get_indexer(nodes * 256 + data[idx])
            idx, nodes = idx[nodes >= 0], nodes[nodes >= 0]
            pieces_by_end.append(np.full(len(data), -1, np.int32))
            pieces_by_end[-1][idx] = self._piece_of_node[nodes]
            idx, nodes = idx[~is_last[idx]] + 1, nodes[~is_last[idx]]
        while pieces_by_end[-1].max() < 0:
            pieces_by_end.pop()
        return Lattice(np.array(pieces_by_end), lengths)


class Lattice:
    """Segmentation lattices for a batch of concatenated strings.

    ``pieces_by_end[k, i]`` is the id of the piece of ``k + 1`` bytes that ends at byte ``i``, or -1 if there is none.
    """

    def __init__(self, pieces_by_end: np.ndarray, lengths: np.ndarray) -> None:
        self._ending = pieces_by_end
        self._lengths = lengths
        self._last = np.cumsum(lengths) - 1

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return the natural log of each string's marginal probability."""
        return self._sweep(self._ending, log_probs, backwards=False)[1][self._last]

    def expected_counts(
        self, log_probs: np.ndarray, frequencies: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece, weighting the strings by ``frequencies``."""
        pieces_by_start = np.array(
            [
                np.roll(piece_ids, -offset)
                for offset, piece_ids in enumerate(self._ending)
            ]
        )
        forward, forward_inclusive = self._sweep(
            self._ending, log_probs, backwards=False
        )
        backward, _ = self._sweep(pieces_by_start, log_probs, backwards=True)
        backward += np.repeat(
            np.log(frequencies) - forward_inclusive[self._last], self._lengths
        )
        counts = np.zeros(len(log_probs))
        for offset, piece_ids in enumerate(self._ending):
            idx = np.flatnonzero(piece_ids >= 0)
            arc_counts = np.exp(
                forward[idx - offset] + log_probs[piece_ids[idx]] + backward[idx]
            )
            counts += np.bincount(piece_ids[idx], arc_counts, len(counts))
        return counts

    def _sweep(
        self, arcs: np.ndarray, log_probs: np.ndarray, backwards: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each byte's prefix (or suffix, if ``backwards``) log probability, excluding and including the byte."""
        weights = np.append(log_probs, -np.inf)
        direction = -1 if backwards else 1
        # Each byte has a state. A padding state between strings holds the initial log probability, 0, for either pass.
        states = (
            np.arange(arcs.shape[1])
            + np.repeat(np.arange(len(self._lengths)), self._lengths)
            + len(arcs)
        )
        state_scores = np.zeros(states[-1] + len(arcs) + 1)
        arc_offsets = direction * np.arange(1, len(arcs) + 1)[:, None]
        for idx in iter_timestep_indices(self._lengths, backwards):
            path_scores = (
                state_scores[states[idx] - arc_offsets]
                + weights[arcs.take(idx, axis=1)]
            )
            max_scores = path_scores.max(axis=0)
            state_scores[states[idx]] = max_scores + np.log(
                np.exp(path_scores - max_scores).sum(axis=0)
            )
        return state_scores[states - direction], state_scores[states]
