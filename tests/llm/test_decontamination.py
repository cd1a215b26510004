import math
import re
from collections import Counter
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pytest

from swipelink.llm.decontamination import Benchmark, drop_contaminated, find_leaks
from swipelink.llm.wand import BlockMaxIndex
from tests.helpers import rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    as_dicts,
    collect_by_doc_id,
    clashes_survive,
    make_documents,
    prose,
    with_conflicting_columns,
)

# Synthetic benchmark items.
QUESTIONS = [
    prose(1000 + i, num_words) for i, num_words in enumerate([24, 24, 36, 36, 48, 300])
]
ANSWERS = [prose(2000 + i, 4) for i in range(len(QUESTIONS))]


@pytest.fixture(scope="module")
def benchmark(spark):
    items = [
        *zip(range(len(QUESTIONS)), QUESTIONS, ANSWERS),
        (0, QUESTIONS[0], ANSWERS[0]),
        (90, None, None),
    ]
    return Benchmark(
        spark.createDataFrame(items, "item_id long, text string, answer string"),
        answer="answer",
    )


@pytest.mark.parametrize("threshold", [0.05, 0.3, 0.8, 1.5])
def test_wand_matches_exhaustive_scoring(threshold):
    rng = np.random.default_rng(3)
    term_probs = 0.9 / np.arange(1, 81) ** 0.8
    impacts = rng.random((400, 80)) ** 3 * 0.4 * (rng.random((400, 80)) < term_probs)
    query_matrix = rng.random((150, 80)) < rng.random((150, 1)) * 0.6
    doc_ids, terms = np.nonzero(impacts)
    index = BlockMaxIndex(terms * 7, doc_ids, impacts[doc_ids, terms])
    query_ids, query_terms = np.tile(np.nonzero(query_matrix), 2)
    batches = index.search(
        query_ids, index.terms.get_indexer(query_terms * 7), threshold
    )
    actual = {
        (query_id, doc_id): score
        for batch in batches
        for query_id, doc_id, score in zip(*batch)
    }
    scores = query_matrix @ impacts.T
    assert actual == pytest.approx(
        {pair: scores[pair] for pair in zip(*np.nonzero(scores >= threshold))}
    )


def test_detects_leaks_and_ignores_fragments(spark, benchmark):
    one_word_changed = re.sub(r"^((?:\S+\s){17})\S+", r"\1other", QUESTIONS[2])
    injected_texts = [
        f"{QUESTIONS[0]} Answer: {ANSWERS[0]}",
        QUESTIONS[1].upper().replace(" ", "** "),
        one_word_changed,
        QUESTIONS[5],
        " ".join(QUESTIONS[3].split()[:10]),
        " ".join(reversed(QUESTIONS[4].split())),
        ANSWERS[4],
    ]
    docs_df = make_documents(
        spark,
        [
            f"{prose(i, 50 + 9 * i)} {text} {prose(30 + i)}"
            for i, text in enumerate(injected_texts)
        ],
    )
    leaks_df = find_leaks(docs_df, benchmark)
    leaks_by_doc = collect_by_doc_id(leaks_df)
    assert {doc_id: row["item_id"] for doc_id, row in leaks_by_doc.items()} == {
        0: 0,
        1: 1,
        2: 2,
        3: 5,
    }
    assert [
        (leaks_by_doc[i]["question_overlap"], leaks_by_doc[i]["answer_overlap"])
        for i in range(4)
    ] == [(1, 1), (1, 0), (31 / 34, 0), (1, 0)]
    assert rows(find_leaks(docs_df, replace(benchmark, shard_words=200))) == rows(
        leaks_df
    )


def test_bm25_share_matches_reference(spark):
    def count_bigrams(text):
        return Counter(pairwise(re.findall(r"\w+", text.lower())))

    questions = [
        *QUESTIONS[:4],
        f"{QUESTIONS[0][:60]} {QUESTIONS[0][:60]} {prose(1, 12)}",
    ]
    bigram_counts = list(map(count_bigrams, questions))
    passage = questions[4][:-20]
    relative_length = (
        bigram_counts[4].total()
        * len(bigram_counts)
        / sum(counts.total() for counts in bigram_counts)
    )
    weights = {}
    for term, term_freq in bigram_counts[4].items():
        doc_freq = sum(term in counts for counts in bigram_counts)
        weights[term] = (
            math.log(1 + (5.5 - doc_freq) / (doc_freq + 0.5))
            * term_freq
            / (term_freq + 1.2 * (0.25 + 0.75 * relative_length))
        )
    items_df = spark.createDataFrame(
        [(*item, "") for item in enumerate(questions)], ["item_id", "text", "answer"]
    )
    (leak,) = as_dicts(
        find_leaks(
            make_documents(spark, [passage]), Benchmark(items_df, answer="answer")
        )
    )
    matched_weight = sum(weights.get(term, 0) for term in count_bigrams(passage))
    assert leak["bm25_share"] == pytest.approx(matched_weight / sum(weights.values()))


def test_handles_missing_answers_null_ids_and_non_latin_scripts(spark):
    chinese = "这是一个为了测试而编造的问题它的答案也是编造的"
    items_df = spark.createDataFrame(
        [("zh", chinese), (None, QUESTIONS[0]), ("short", "one")], ["item_id", "text"]
    )
    docs_df = make_documents(
        spark, [f"前言{chinese}后记", QUESTIONS[0], "one", chinese[:10], chinese[10:]]
    )
    leaks_df = find_leaks(docs_df, Benchmark(items_df))
    assert rows(leaks_df, "doc_id", "item_id", "answer_overlap") == {
        (0, "zh", 1): 1,
        (1, None, 1): 1,
    }


def test_handles_edge_case_rows(spark, benchmark):
    contaminated, clean = (
        {"doc_id": None, "text": text} for text in (QUESTIONS[1], prose(5))
    )
    trailing_leak = f"{prose(6, 200_000, 'de')} {QUESTIONS[0]}"
    docs_df = with_conflicting_columns(
        make_documents(
            spark,
            [*EDGE_CASE_TEXTS, contaminated, contaminated, clean, clean, trailing_leak],
        ),
        "leak",
        "item_id",
    )
    assert rows(find_leaks(docs_df, benchmark), "doc_id", "item_id") == {
        (None, 1): 1,
        (12, 0): 1,
    }
    clean_rows = as_dicts(drop_contaminated(docs_df, benchmark))
    assert Counter(row["text"] for row in clean_rows) == Counter(
        [*EDGE_CASE_TEXTS, prose(5), prose(5)]
    )
    assert all(
        list(row) == docs_df.columns and clashes_survive(row) for row in clean_rows
    )


def test_handles_empty_inputs(spark, benchmark):
    assert find_leaks(make_documents(spark, []), benchmark).isEmpty()
    assert drop_contaminated(
        make_documents(spark, QUESTIONS), Benchmark(benchmark.items.limit(0))
    ).count() == len(QUESTIONS)
