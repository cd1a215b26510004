"""Tests that processing long texts in chunks bounds memory usage without changing results."""

import tracemalloc
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from swipelink.llm import decontamination, language, line_quality, simhash, texts
from tests.llm.made_up import prose


def language_profile(batch: pa.Array) -> list[np.ndarray]:
    _, ngrams, ranks = language._build_document_profiles(batch, longest=4, size=300)
    return [np.sort(ngrams), ranks[np.argsort(ngrams)]]


def fingerprints(batch: pa.Array) -> list[int]:
    return simhash._compute_fingerprints(batch, width=3).to_pylist()


KERNELS = [
    language_profile,
    fingerprints,
    decontamination._tokenize_and_hash,
    line_quality._extract_line_features,
]


@given(
    st.text("abÉß漢🙂.1 \t\n\xa0", max_size=60),
    st.integers(1, 9),
    st.sampled_from([pa.string(), pa.large_string()]),
)
@settings(deadline=None, database=None, derandomize=True, max_examples=200)
def test_results_are_independent_of_chunk_size(text, chunk_size, text_type):
    batch = pa.array(["before", text], text_type)[1:]
    expected = [kernel(batch) for kernel in KERNELS]
    with patch.object(texts, "SLICE_BYTES", chunk_size):
        assert (
            "".join(chunk[0].as_py() for chunk in texts.iter_text_chunks(batch)) == text
        )
        np.testing.assert_equal([kernel(batch) for kernel in KERNELS], expected)


def test_limits_arrow_batch_size_unless_session_overrides_it(spark):
    def get_max_batch_bytes(session) -> int:
        texts.limit_arrow_batch_size(session)
        df = session.range(1000, numPartitions=1).selectExpr(
            "repeat('x', 10000) AS text"
        )
        sizes = df.mapInArrow(
            lambda batches: (
                pa.record_batch({"n": [batch.nbytes]}) for batch in batches
            ),
            "n long",
        )
        return sizes.groupBy().max().first()[0]

    assert get_max_batch_bytes(spark.newSession()) < 1.1 * texts.BATCH_BYTES
    configured_session = spark.newSession()
    configured_session.conf.set(texts.BATCH_SETTING, "8m")
    assert get_max_batch_bytes(configured_session) > 3 * texts.BATCH_BYTES


@pytest.mark.parametrize("kernel", KERNELS)
def test_peak_memory_is_bounded_for_long_lines(kernel):
    batch = pa.array([prose(1, 15_000).replace("\n", " ") * 100])
    tracemalloc.start()
    try:
        kernel(batch)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 16 * batch.nbytes
