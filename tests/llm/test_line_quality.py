from itertools import pairwise, product

import numpy as np
import pytest

from swipelink.llm.chain_crf import ChainCrf
from swipelink.llm.line_quality import fit_line_model, score_quality
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    as_dicts,
    collect_by_doc_id,
    clashes_survive,
    make_documents,
    junk,
    prose,
    with_conflicting_columns,
)

LENGTHS = np.array([3, 1, 5, 2])
FEATURES = np.random.default_rng(0).normal(size=(LENGTHS.sum(), 2))
CRF_PARAMS = np.array([0.7, -1.3, -0.4, -2.0])


def make_crf(params):
    return ChainCrf(params[:-2], *params[-2:])


def labelling_probabilities(emission_scores):
    """Compute the probability of every label sequence for a single chain."""
    transition_scores = {(0, 1): CRF_PARAMS[-2], (1, 0): CRF_PARAMS[-1]}
    paths = list(product((0, 1), repeat=len(emission_scores)))
    weights = np.exp(
        [
            emission_scores @ path
            + sum(transition_scores.get(transition, 0) for transition in pairwise(path))
            for path in paths
        ]
    )
    return dict(zip(paths, weights / weights.sum()))


def test_marginals_and_loss_match_brute_force():
    split_indices = np.cumsum(LENGTHS)[:-1]
    labels = np.arange(LENGTHS.sum()) % 3 % 2
    chains = [
        labelling_probabilities(emission_scores)
        for emission_scores in np.split(FEATURES @ CRF_PARAMS[:-2], split_indices)
    ]
    expected = np.concatenate(
        [sum(np.array(path) * prob for path, prob in chain.items()) for chain in chains]
    )
    assert make_crf(CRF_PARAMS).marginals(FEATURES, LENGTHS) == pytest.approx(expected)

    loss, gradient = make_crf(CRF_PARAMS).loss(FEATURES, LENGTHS, labels)
    assert loss == pytest.approx(
        -sum(
            np.log(chain[tuple(chain_labels)])
            for chain, chain_labels in zip(chains, np.split(labels, split_indices))
        )
    )
    perturbed_losses = [
        make_crf(CRF_PARAMS + step).loss(FEATURES, LENGTHS, labels)[0]
        for step in 1e-6 * np.eye(len(CRF_PARAMS))
    ]
    assert gradient == pytest.approx(
        (np.array(perturbed_losses) - loss) / 1e-6, abs=1e-4
    )


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (prose if doc_id % 4 else junk)(doc_id, 20 + 7 * (doc_id % 30))
        for doc_id in range(200)
    ]
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(200)]
    labels += [(1, 1), (2, None), (None, 0), (999, 0), (200, 0)]
    return fit_line_model(
        make_documents(spark, [*texts, None]),
        spark.createDataFrame(labels, "doc_id long, quality int"),
    )


def test_classifies_unseen_documents_and_lines(spark, model):
    mixed_text = "\n".join([prose(500, 144), junk(501, 144)])
    good, bad, mixed = collect_by_doc_id(
        score_quality(make_documents(spark, [prose(502), junk(503), mixed_text]), model)
    ).values()
    assert good["score"] > 0.9 and bad["score"] < 0.1
    assert mixed["good_lines"] == [True] * 4 + [False] * 4
    weights = [len(line.replace(" ", "")) for line in mixed_text.split("\n")]
    assert mixed["score"] == pytest.approx(
        np.average(mixed["line_scores"], weights=weights)
    )


def test_line_score_depends_on_neighbouring_lines(spark, model):
    ambiguous_line = f"{prose(3, 18)} {junk(4, 18)}"
    texts = [
        "\n".join([make_text(1, 72), ambiguous_line, make_text(2, 72)])
        for make_text in (prose, junk)
    ]
    good_context_score, bad_context_score = (
        row["line_scores"][2]
        for row in as_dicts(score_quality(make_documents(spark, texts), model))
    )
    assert good_context_score > 0.5 > bad_context_score


def test_handles_edge_case_rows(spark, model):
    duplicate_row = {"doc_id": None, "text": prose(7), "lang": None, "source": None}
    trailing_junk_text = f"{prose(8, 1000)}\n{junk(9, 200_000)}"
    docs = with_conflicting_columns(
        make_documents(
            spark, [*EDGE_CASE_TEXTS, duplicate_row, duplicate_row, trailing_junk_text]
        ),
        "SCORE",
    )
    rows = as_dicts(score_quality(docs, model))
    assert [row["score"] for row in rows[:3]] == [0, 0, 0]
    assert all(
        0 <= row["score"] <= 1 and clashes_survive(row) and "SCORE" not in row
        for row in rows
    )
    assert rows[-3] == rows[-2] and rows[-1]["score"] < 0.1
    assert score_quality(make_documents(spark, []), model).isEmpty()


def test_score_is_neutral_when_sample_has_no_labels(spark):
    docs = make_documents(spark, [prose(1)])
    labels = spark.createDataFrame([(0, 1)], "doc_id long, quality int")
    assert score_quality(
        docs, fit_line_model(docs, labels, max_lines=2)
    ).first().score == pytest.approx(0.5)
