import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from swipelink.llm import token_counts
from swipelink.llm.lattice import PieceTrie
from swipelink.llm.lm_scoring import PieceModel, score_likelihood
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    as_dicts,
    clashes_survive,
    make_documents,
    prose,
    with_conflicting_columns,
    words_of,
)

PIECES = ["▁", "▁th", "▁the", "ther", "é", "two▁words", *SYLLABLES["en"]]
MODEL = PieceModel.from_scores(
    {piece: -1 - rank / 4 for rank, piece in enumerate(PIECES)}
)
PIECE_PROBABILITIES = dict(zip(MODEL.pieces, MODEL.probabilities))


def segmentations(data):
    if not data:
        yield []
    for end in range(1, len(data) + 1):
        if data[:end] in PIECE_PROBABILITIES:
            yield from ([data[:end], *rest] for rest in segmentations(data[end:]))


def whole_text_likelihood(text):
    """Compute the log10 likelihood with the forward algorithm, using a single lattice for the whole text."""
    data = "".join(f" {word}" for word in words_of(text, lower=True)).encode() + b"\n"
    log_alpha = [0.0]
    for end in range(1, len(data) + 1):
        starts = [
            start
            for start in range(max(end - 4, 0), end)
            if data[start:end] in PIECE_PROBABILITIES
        ]
        log_alpha.append(
            np.logaddexp.reduce(
                [
                    log_alpha[start] + math.log(PIECE_PROBABILITIES[data[start:end]])
                    for start in starts
                ]
            )
        )
    return log_alpha[-1] / math.log(10)


def test_lattice_matches_brute_force_segmentation():
    strings = [" there", "t", "her", " étheringé", "\n", " 🙂"]
    frequencies = np.array([3, 1, 2, 5, 1, 1])
    lattice = PieceTrie(MODEL.pieces).lattice(pa.array(strings))
    log_probs = np.log(MODEL.probabilities)
    likelihoods, expected_counts = [], Counter()
    for string, frequency in zip(strings, frequencies):
        paths = [
            (path, math.prod(map(PIECE_PROBABILITIES.get, path)))
            for path in segmentations(string.encode())
        ]
        likelihoods.append(sum(prob for _, prob in paths))
        for path, prob in paths:
            expected_counts.update(
                {
                    piece: count * frequency * prob / likelihoods[-1]
                    for piece, count in Counter(path).items()
                }
            )
    assert lattice.log_likelihoods(log_probs) == pytest.approx(np.log(likelihoods))
    assert lattice.expected_counts(log_probs, frequencies) == pytest.approx(
        [expected_counts[piece] for piece in MODEL.pieces]
    )
    assert b"two words" not in PIECE_PROBABILITIES and sum(
        PIECE_PROBABILITIES.values()
    ) == pytest.approx(1)


@pytest.mark.parametrize("common_bytes", [0, 2_000, 1 << 20])
def test_scores_are_exact_regardless_of_joined_token_count(
    spark, monkeypatch, common_bytes
):
    monkeypatch.setattr(token_counts, "COMMON_BYTES", common_bytes)
    duplicate_row = {"doc_id": None, "text": prose(50)}
    texts = [*EDGE_CASE_TEXTS, *(prose(seed, 150) for seed in range(12))]
    docs = with_conflicting_columns(
        make_documents(spark, [*texts, duplicate_row, duplicate_row]), "score", "rare"
    ).withColumn("copy", col("text"))
    result = as_dicts(
        score_likelihood(docs, MODEL, training=col("doc_id") % 2 == 0, passes=0)
    )

    counts = Counter(
        token for text in texts[::2] for token in [*words_of(text, lower=True), None]
    )
    assert len(result) == len(texts) + 2 and all(map(clashes_survive, result))
    for row in result:
        frequencies = [
            counts[token] for token in [*words_of(row["copy"], lower=True), None]
        ]
        base_score = sum(
            math.log10((count + 0.5) / (counts.total() + 0.5 * (len(counts) + 1)))
            for count in frequencies
        )
        assert (row["n_tokens"], row["n_known"]) == (
            len(frequencies),
            np.count_nonzero(frequencies),
        )
        assert (row["base_score"], row["score"]) == pytest.approx(
            (base_score, whole_text_likelihood(row["copy"]))
        )
        assert row["train_tokens"] == counts.total()


def test_training_improves_held_out_likelihood_and_long_texts_do_not_underflow(spark):
    docs = make_documents(spark, [prose(1, 200_000), prose(2), prose(3, lang="de")])
    result = sorted(
        as_dicts(score_likelihood(docs, MODEL, col("doc_id") == 0)),
        key=lambda row: row["doc_id"],
    )
    train_score, same_lang_score, other_lang_score = (
        row["score"] / row["n_tokens"] for row in result
    )
    assert result[0]["n_tokens"] == 200_001 and train_score == pytest.approx(
        same_lang_score, rel=0.1
    )
    assert (
        result[1]["score"] > whole_text_likelihood(prose(2))
        and same_lang_score > other_lang_score
    )


def test_handles_empty_input_and_empty_training_set(spark):
    assert score_likelihood(
        make_documents(spark, []).select("text"), MODEL, passes=1
    ).isEmpty()
    (row,) = as_dicts(
        score_likelihood(make_documents(spark, ["a b"]), MODEL, lit(False), passes=1)
    )
    assert (row["n_known"], row["train_tokens"], row["base_score"]) == (0, 0, 0)
    assert row["score"] == pytest.approx(whole_text_likelihood("a b"))
