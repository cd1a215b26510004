"""Document likelihood scoring with a unigram subword model (Kudo, "Subword regularization", 2018).

A text's probability is the sum over all its segmentations. Pieces never cross word boundaries, so the sum factorises
over words and a lattice is only needed for each distinct word in the corpus.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count_if, lit, log10, when, zeroifnull

from swipelink.llm.lattice import PieceTrie
from swipelink.llm.texts import apply_text_kernel, iter_text_slices
from swipelink.llm.token_counts import END, count_tokens, sum_over_tokens
from swipelink.shipping import register_pickle_by_value
from swipelink.workspace import materialize_to_parquet

register_pickle_by_value(__name__)

# SentencePiece marker for the space before a word.
WORD_START = "▁"


@dataclass(frozen=True)
class PieceModel:
    """UTF-8 encoded subword pieces and their probabilities, which sum to 1."""

    pieces: list[bytes]
    probabilities: np.ndarray

    @classmethod
    def from_scores(cls, scores: Mapping[str, float]) -> PieceModel:
        """Build a model from a mapping of pieces to natural log probabilities.

        Pieces that cross word boundaries are dropped. Missing single bytes are added with the lowest piece
        probability (byte fallback), so every text has a non-zero probability.
        """
        weights: dict[bytes, float] = defaultdict(float)
        for piece, score in scores.items():
            encoded = piece.replace(WORD_START, " ").encode()
            if encoded == b" " or encoded.split() == [encoded.removeprefix(b" ")]:
                weights[encoded] += np.exp(score)
        weights = (
            dict.fromkeys(
                (bytes([byte]) for byte in range(256)),
                min(weights.values(), default=1.0),
            )
            | weights
        )
        return cls(
            list(weights), np.array(list(weights.values())) / sum(weights.values())
        )

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Load a SentencePiece model. Scores that are merge ranks are converted to probabilities using Zipf's law."""
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        piece_ids = [
            piece_id
            for piece_id in range(len(processor))
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = np.array(processor.get_score(piece_ids))
        if np.array_equal(scores, scores.round()):
            scores = -np.log(np.searchsorted(np.sort(-scores), -scores, "right"))
        return cls.from_scores(dict(zip(processor.id_to_piece(piece_ids), scores)))


def adapt_weights(
    model: PieceModel,
    token_counts: DataFrame,
    passes: int = 2,
    prior_strength: float = 10_000,
) -> PieceModel:
    """Fit the piece probabilities to each ``token``'s ``train_count`` by expectation maximisation (EM).

    The vocabulary is fixed, and the original probabilities act as a prior with a total of ``prior_strength``
    pseudo-counts. Each pass collects one value per piece to the driver.
    """
    trie = PieceTrie(model.pieces)
    tokens_df = token_counts.filter("train_count > 0").select(
        _with_word_prefix("token").alias("spelt"), "train_count"
    )

    def compute_expected_counts(log_probabilities: np.ndarray) -> np.ndarray:
        def compute_partition_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            piece_counts = np.zeros(len(log_probabilities))
            for batch in batches:
                for row_slice in iter_text_slices(batch["spelt"]):
                    lattice = trie.lattice(batch["spelt"][row_slice])
                    piece_counts += lattice.expected_counts(
                        log_probabilities, batch["train_count"][row_slice].to_numpy()
                    )
            yield pa.record_batch(
                {
                    "piece": np.flatnonzero(piece_counts),
                    "uses": piece_counts[piece_counts > 0],
                }
            )

        totals = (
            tokens_df.mapInArrow(compute_partition_counts, "piece long, uses double")
            .groupBy("piece")
            .sum("uses")
            .toArrow()
        )
        return np.bincount(
            totals[0].to_numpy(), totals[1].to_numpy(), len(log_probabilities)
        )

    probabilities = model.probabilities
    for _ in range(passes):
        weights = (
            compute_expected_counts(np.log(probabilities))
            + prior_strength * model.probabilities
        )
        probabilities = weights / weights.sum()
    return PieceModel(model.pieces, probabilities)


def token_likelihood(token_col: str, model: PieceModel) -> Column:
    """Return each token's log10 probability, marginalised over all its segmentations."""
    trie = PieceTrie(model.pieces)
    log_probabilities = np.log(model.probabilities)

    def score_batch(tokens: pa.Array) -> pa.Array:
        return pa.array(
            trie.lattice(tokens).log_likelihoods(log_probabilities) / np.log(10)
        )

    return apply_text_kernel(score_batch, "double", _with_word_prefix(token_col))


def score_likelihood(
    documents: DataFrame,
    model: PieceModel,
    training: Column | None = None,
    text_col: str = "text",
    passes: int = 2,
) -> DataFrame:
    """Replace each text with its subword log10 probability, ``score``, and a word-level baseline, ``base_score``.

    Both models are trained on the rows where ``training`` is true (all rows by default). With ``passes=0``, the
    vocabulary scores are used unchanged. ``base_score`` sums ``log10((c + 0.5) / (N + 0.5 * (V + 1)))`` over the
    document's ``n_tokens`` tokens, where ``c`` is the token's training count, ``N`` (``train_tokens``) is the total
    number of training tokens and ``V`` is the distinct count. ``n_known`` counts the document's tokens that were seen
    in training. A null or empty text contains only the end token.
    """
    token_counts = materialize_to_parquet(
        count_tokens(documents, lit(True) if training is None else training, text_col)
    )
    train_count = col("train_count")
    total_tokens, vocab_size = token_counts.select(
        zeroifnull(F.sum(train_count)), count_if(train_count > 0)
    ).first()
    token_metrics = {
        "n_tokens": lit(1),
        "n_known": (train_count > 0).cast("int"),
        "base_score": log10(
            (train_count + 0.5) / (total_tokens + 0.5 * (vocab_size + 1))
        ),
        "score": token_likelihood("token", adapt_weights(model, token_counts, passes)),
    }
    scored_df = sum_over_tokens(
        documents,
        token_counts.withColumns(token_metrics),
        list(token_metrics),
        text_col,
    )
    count_cols = {
        "n_tokens": col("n_tokens"),
        "n_known": col("n_known"),
        "train_tokens": lit(total_tokens),
    }
    return scored_df.withColumns(
        {name: column.cast("long") for name, column in count_cols.items()}
    )


def _with_word_prefix(token_col: str) -> Column:
    return when(col(token_col) == END, END).otherwise(concat(lit(" "), token_col))
