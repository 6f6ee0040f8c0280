from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from custview.llm.queries import repeated_substring_report
from custview.llm.substring_dedup import remove_repeated_substrings
from custview.llm.suffix_arrays import build_lcp_array, build_suffix_array
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    documents,
    generate_text,
    load_document_texts,
    with_duplicate_and_null_ids,
)
from tests.support import assert_rows_equal


def compute_reference_substring_dedup(
    texts: dict[int, str | None], window: int
) -> list[tuple]:
    encoded_docs = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    hashes = {
        doc_id: [
            hash(content[offset : offset + window])
            for offset in range(len(content) - window + 1)
        ]
        for doc_id, content in encoded_docs.items()
    }
    counts = Counter(
        window_hash for doc_hashes in hashes.values() for window_hash in doc_hashes
    )
    rows = []
    for doc_id, content in encoded_docs.items():
        duplicate_mask = np.zeros(len(content), bool)
        for offset, window_hash in enumerate(hashes[doc_id]):
            if counts[window_hash] > 1:
                duplicate_mask[offset : offset + window] = True
        span_bounds = (
            np.flatnonzero(np.diff(duplicate_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        spans = [{"start": start, "end": end} for start, end in span_bounds]
        rows.append(
            (
                doc_id,
                len(content),
                spans,
                np.frombuffer(content, np.uint8)[~duplicate_mask].tobytes(),
            )
        )
    return rows


@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 255]), max_size=40).map(bytes),
        min_size=1,
        max_size=5,
    )
)
def test_suffix_and_lcp_arrays_match_naive_sort(passages):
    passages += passages[:1]
    suffixes = [
        passage[offset:] for passage in passages for offset in range(len(passage) + 1)
    ]
    data = np.frombuffer(b"".join(passage + b"\0" for passage in passages), np.uint8)
    suffix_lengths = np.array([len(suffix) for suffix in suffixes])
    suffix_array = build_suffix_array(data, suffix_lengths)
    assert suffix_array.tolist() == sorted(
        range(len(suffixes)), key=suffixes.__getitem__
    )
    expected_lcp = [
        len(os.path.commonprefix([suffixes[i], suffixes[j]]))
        for i, j in zip(suffix_array, suffix_array[1:])
    ]
    assert build_lcp_array(data, suffix_lengths, suffix_array).tolist() == [
        0,
        *expected_lcp,
    ]


def test_sample_corpus_report_matches_brute_force(spark, small_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(deduped_bytes),
            len(spans),
            hashlib.sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, size, spans, deduped_bytes in compute_reference_substring_dedup(
            load_document_texts(small_dir), 400
        )
    ]
    assert any(row[2] for row in expected)
    assert_rows_equal(repeated_substring_report(spark, small_dir), expected)


def test_boundary_periodic_long_and_edge_case_texts_match_brute_force(spark):
    passage = generate_text(1, 200)
    long_text = generate_text(2, 120_000)
    texts = [
        generate_text(0, 300),
        *(f"{delimiter}{passage[:400]}{delimiter}" for delimiter in "12"),
        *(f"{delimiter}{passage[500:899]}{delimiter}" for delimiter in "34"),
        *(
            "q" * 400,
            "r" * 401,
            generate_text(3, 8) * 12,
            "é" * 300 + "è",
            generate_text(4, 100) + "|" + generate_text(4, 100),
        ),
        *(
            long_text,
            long_text[2**18 - 300 : 2**18 + 500],
            passage[:200],
            passage[200:400],
        ),
        *EDGE_CASE_TEXTS,
    ]
    expected = compute_reference_substring_dedup(dict(enumerate(texts)), 400)
    result_df = remove_repeated_substrings(
        with_conflicting_columns(with_duplicate_and_null_ids(documents(spark, texts)))
    )
    assert_rows_equal(result_df, expected + expected[:1])


@pytest.mark.parametrize("crowd", [3, 1_000])
def test_small_shards_and_hot_anchors_match_brute_force(spark, unusual_session, crowd):
    rng = random.Random(crowd)

    def generate_noise() -> str:
        return "".join(rng.choices("ab", k=rng.randint(0, 30)))

    texts = [
        generate_noise() + "common passage!"[: rng.randint(12, 15)] + generate_noise()
        for _ in range(150)
    ] + ["z" * 3_000] * 5
    result_df = remove_repeated_substrings(
        documents(spark, texts), 26, crowd=crowd, shard_bytes=2_000
    )
    assert_rows_equal(
        result_df, compute_reference_substring_dedup(dict(enumerate(texts)), 26)
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(documents(spark, [])).isEmpty()
