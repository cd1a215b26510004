from collections import Counter

import pytest

from swipelink.llm.language import fit_language_profiles, identify_language
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    as_dicts,
    clashes_survive,
    make_documents,
    prose,
    with_conflicting_columns,
)

TRAINING_DOCS = [
    {"text": prose(seed, 200, lang), "lang": lang}
    for lang in SYLLABLES
    for seed in range(5)
]


def reference_profile(text, size):
    words = "".join(
        char.lower()[0] if char.isalpha() else " " for char in text or ""
    ).split()
    ngrams = (
        f" {word} "[i : i + n]
        for word in words
        for n in range(1, 5)
        for i in range(len(word) + 3 - n)
    )
    counts = Counter(ngram for ngram in ngrams if ngram != " ")
    ranks = {
        ngram: sum(other > count for other in counts.values())
        for ngram, count in counts.items()
    }
    return {ngram: rank for ngram, rank in ranks.items() if rank < size}


@pytest.fixture(scope="module")
def profiles(spark):
    ignored_docs = [
        {"text": prose(9, lang="ru"), "lang": None},
        {"text": None},
        {"text": "123", "lang": "xx"},
    ]
    return fit_language_profiles(
        make_documents(spark, TRAINING_DOCS + ignored_docs), size=150
    )


def test_predictions_match_reference_out_of_place_distance(spark, profiles):
    ranks_by_lang = {
        lang: reference_profile(
            " ".join(row["text"] for row in TRAINING_DOCS if row["lang"] == lang), 150
        )
        for lang in SYLLABLES
    }
    texts = (
        [
            prose(50 + num_words, num_words, lang)
            for lang in SYLLABLES
            for num_words in (1, 5, 400)
        ]
        + EDGE_CASE_TEXTS
        + ["漢字"]
    )
    for row in as_dicts(
        identify_language(make_documents(spark, texts), profiles, document_size=60)
    ):
        doc_ranks = reference_profile(row["text"], 60)
        distance, nearest_lang = min(
            (
                sum(
                    abs(lang_ranks[ngram] - rank) if ngram in lang_ranks else 150
                    for ngram, rank in doc_ranks.items()
                ),
                lang,
            )
            for lang, lang_ranks in ranks_by_lang.items()
        )
        expected = (
            (nearest_lang, pytest.approx(1 - distance / (150 * len(doc_ranks))))
            if doc_ranks
            else ("und", 0)
        )
        assert (row["lang_pred"], row["score"]) == expected


def test_identifies_unseen_texts_regardless_of_label(spark, profiles):
    expected_langs = [lang for lang in SYLLABLES for _ in range(10)]
    docs_df = make_documents(
        spark, [prose(100 + seed, 15, lang) for seed, lang in enumerate(expected_langs)]
    )
    assert [
        row["lang_pred"] for row in as_dicts(identify_language(docs_df, profiles))
    ] == expected_langs


def test_handles_edge_case_rows(spark, profiles):
    duplicate_doc = {"doc_id": None, "text": prose(1, lang="de"), "lang": None}
    mostly_russian = f"{prose(2, 2000)} {prose(3, 150_000, 'ru')}"
    docs_df = with_conflicting_columns(
        make_documents(spark, [duplicate_doc, duplicate_doc, mostly_russian, "漢字"]),
        "lang_pred",
        "Score",
    )
    rows = as_dicts(identify_language(docs_df, profiles))
    assert [row["lang_pred"] for row in rows] == ["de", "de", "ru", "de"] and rows[-1][
        "score"
    ] == 0
    assert all(map(clashes_survive, rows))
    assert identify_language(make_documents(spark, []), profiles).isEmpty()


def test_returns_undetermined_without_profiles(spark):
    (row,) = as_dicts(
        identify_language(
            make_documents(spark, [prose(1)]),
            fit_language_profiles(make_documents(spark, [])),
        )
    )
    assert (row["lang_pred"], row["score"]) == ("und", 0)
