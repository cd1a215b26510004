"""Test corpus queries on the standard tables: exact columns against reference SQL, predictions against held-out labels."""

import duckdb
import pytest

from swipelink.llm import queries
from swipelink.llm.sql import TEXT_METRICS_SQL, WORD_LIKELIHOOD_SQL


@pytest.fixture
def ask(spark, larger_data_dir):
    """Return a helper that runs a query, then a DuckDB statement over its result (``found``) and the standard tables."""

    def run(query, statement):
        conn = duckdb.connect()
        for name in ("documents", "labels", "benchmark"):
            conn.read_parquet(f"{larger_data_dir}/{name}.parquet").create_view(name)
        conn.register("found", query(spark, larger_data_dir).toArrow())
        return conn.sql(statement).fetchall()[0]

    return run


def test_word_likelihoods_match_reference_sql(ask):
    statement = f"""
        SELECT count(*) = (SELECT count(*) FROM documents), max(abs(found.base_score - expected.base_score)), max(score)
        FROM found JOIN ({WORD_LIKELIHOOD_SQL}) expected USING (doc_id, held_out, n_tokens, n_known, train_tokens)"""
    all_rows_matched, max_error, max_score = ask(queries.document_likelihood, statement)
    assert all_rows_matched and max_error < 1e-6 and max_score < 0


def test_text_metrics_match_reference_sql_and_rules_agree_with_labels(ask):
    statement = f"""
        SELECT count(*) = (SELECT count(*) FROM documents), avg((kept = (quality = 1))::INT) FILTER (NOT base_failed)
        FROM found NATURAL JOIN ({TEXT_METRICS_SQL}) LEFT JOIN labels USING (doc_id)"""
    all_rows_matched, agreement = ask(queries.quality_verdicts, statement)
    assert all_rows_matched and agreement >= 0.98


def test_predicts_quality_of_held_out_documents(ask):
    statement = """
        SELECT avg(predicted) FILTER (quality = 1), avg(predicted) FILTER (quality = 0)
        FROM found JOIN labels USING (doc_id) WHERE held_out"""
    true_positive_rate, false_positive_rate = ask(queries.document_quality, statement)
    assert true_positive_rate >= 0.95 and false_positive_rate <= 0.1


def test_predicts_language_of_held_out_documents(ask):
    statement = "SELECT avg((lang = lang_pred)::INT) FROM found JOIN documents USING (doc_id) WHERE held_out"
    assert ask(queries.document_languages, statement)[0] >= 0.98


def test_benchmark_leaks_match_substring_search(ask):
    statement = """
        SELECT count(*), count(*) FILTER (contaminated AND contained)
        FROM (FROM found WHERE contaminated) FULL JOIN (
            SELECT doc_id, item_id, true AS contained
            FROM documents JOIN benchmark ON contains(upper(documents.text), upper(benchmark.text))
        ) USING (doc_id, item_id)"""
    union_count, intersection_count = ask(queries.benchmark_leaks, statement)
    assert union_count == intersection_count > 0


def test_detects_all_licence_lines(ask):
    statement = """
        SELECT bool_and((licences IS NOT NULL) = regexp_matches(text, 'Licens|reserved')), count(DISTINCT licences)
        FROM found JOIN documents USING (doc_id)"""
    assert ask(queries.document_licences, statement) == (True, 5)
