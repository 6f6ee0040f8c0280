"""Tests that processing long texts in chunks limits memory usage without changing results."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from custview.llm import arrays
from custview.llm.dart_minhash import compute_signatures, weighted_shingles
from custview.llm.fingerprints import parse
from custview.llm.quality import BUCKETS, hashed_ngrams
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text


def ngram_buckets(texts: pa.Array) -> np.ndarray:
    return hashed_ngrams(texts, BUCKETS)[1]


def dart_names(texts: pa.Array) -> np.ndarray:
    return compute_signatures(weighted_shingles(texts, 5), 125)


def phrase_names(texts: pa.Array) -> np.ndarray:
    return np.concatenate(
        [level.names for level in parse(arrays.RaggedArray.of_texts(texts))]
    )


@pytest.fixture(scope="module")
def long_text() -> pa.Array:
    return pa.array([generate_text(1, 600_000)])


@pytest.mark.parametrize("stretch", [1, 7])
@pytest.mark.parametrize("compute", [ngram_buckets, dart_names, phrase_names])
def test_results_are_independent_of_chunk_size(monkeypatch, compute, stretch):
    texts = pa.array(
        [generate_text(1), *EDGE_CASE_TEXTS, "la " * 40, generate_text(2, 30)]
    )
    unchunked_result = compute(texts)
    monkeypatch.setattr(arrays, "STRETCH", stretch)
    assert np.array_equal(compute(texts), unchunked_result)


@pytest.mark.parametrize(
    ("compute", "times_its_size"),
    [(ngram_buckets, 20), (dart_names, 20), (phrase_names, 30)],
)
def test_peak_memory_is_small_multiple_of_input_size(
    long_text, compute, times_its_size
):
    tracemalloc.start()
    try:
        compute(long_text)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < times_its_size * long_text.nbytes
