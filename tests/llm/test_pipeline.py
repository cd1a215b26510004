import pytest

import corpus_pipeline
from swipelink.workspace import materialize_to_parquet
from tests.helpers import rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    as_dicts,
    clashes_survive,
    make_documents,
    junk,
    prose,
    with_conflicting_columns,
)

# Synthetic benchmark item.
BENCHMARK_ITEM = prose(999, 40, "ru")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(
        [(0, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(str(path / "benchmark.parquet"))
    return str(path)


def test_each_stage_drops_only_expected_documents(spark, folder):
    null_metadata_row = {
        "doc_id": None,
        "text": prose(70),
        "lang": None,
        "source": None,
    }
    texts_to_drop = {
        101: junk(71),
        102: prose(3).upper(),
        103: f"{prose(72, 400)} {BENCHMARK_ITEM}",
    }
    records = [
        *EDGE_CASE_TEXTS,
        *map(prose, range(60)),
        {"text": prose(73, 30_000, "de"), "lang": "de"},
        null_metadata_row,
        null_metadata_row,
    ]
    records += [
        {"doc_id": doc_id, "text": text} for doc_id, text in texts_to_drop.items()
    ]
    records += [{"doc_id": 100, "text": "漢字 " * 80, "lang": None}]
    docs = with_conflicting_columns(
        make_documents(spark, records),
        "score",
        "kept",
        "n_words",
        "lang_pred",
        "component",
    )
    input_docs, dropped_ids = docs, []
    for _, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        filtered_docs = materialize_to_parquet(stage(spark, docs, folder))
        assert filtered_docs.dtypes == input_docs.dtypes and rows(
            filtered_docs
        ) <= rows(docs)
        dropped_ids.append({row[0] for row in rows(docs) - rows(filtered_docs)})
        docs = filtered_docs
    assert dropped_ids[0] >= {0, 1, 2, 5, 100} and dropped_ids[0] | dropped_ids[1] == {
        *range(8),
        100,
        101,
    }
    assert dropped_ids[2:] == [{102, None}, {103}]

    mix = corpus_pipeline.mix_to_target(spark, docs, folder)
    samples = as_dicts(mix)
    assert all(map(clashes_survive, samples)) and set(
        rows(mix, "doc_id", "text")
    ) <= set(rows(docs, "doc_id", "text"))
    assert sum(row["source"] is None for row in samples) == 4


def test_handles_empty_corpus(spark, folder):
    make_documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()
