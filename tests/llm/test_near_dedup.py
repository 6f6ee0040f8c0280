from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from custview.llm import near_dedup
from custview.llm.dart_minhash import (
    WeightedSets,
    estimate_pairwise_jaccard,
    compute_signatures,
    compute_pairwise_jaccard,
    weighted_shingles,
)
from custview.llm.group_links import link_groups
from custview.llm.near_dedup import (
    NearDedupConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from custview.llm.queries import near_duplicate_clusters
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    documents,
    replace_words,
    generate_text,
    load_document_texts,
    with_duplicate_and_null_ids,
)
from tests.support import assert_rows_equal


def compute_reference_shingles(text: str | None) -> dict[tuple, float]:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    counts = Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def compute_reference_similarity(left: dict, right: dict) -> float:
    intersection_weight = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return round(
        intersection_weight
        / (sum(left.values()) + sum(right.values()) - intersection_weight),
        9,
    )


def compute_reference_clusters(texts: dict[int, str | None]) -> list[tuple]:
    shingles = {
        doc_id: compute_reference_shingles(text) for doc_id, text in texts.items()
    }
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingles.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    clusters = {doc_id: {doc_id} for doc_id in texts}
    for left_id, right_id in {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }:
        if (
            right_id not in clusters[left_id]
            and compute_reference_similarity(shingles[left_id], shingles[right_id])
            >= 0.8
        ):
            merged_cluster = clusters[left_id] | clusters[right_id]
            clusters.update(dict.fromkeys(merged_cluster, merged_cluster))
    return [
        (doc_id, min(members), len(members), doc_id == min(members))
        for doc_id, members in clusters.items()
    ]


def test_sample_corpus_matches_brute_force(spark, medium_dir):
    assert_rows_equal(
        near_duplicate_clusters(spark, medium_dir),
        compute_reference_clusters(load_document_texts(medium_dir)),
    )


def test_large_sparse_clusters_chains_and_edge_cases_match_brute_force(
    spark, unusual_session
):
    edited_variants = [
        replace_words(generate_text(1, 200), seed, 1 + seed % 6) for seed in range(120)
    ]
    sliding_windows = [
        " ".join(generate_text(2, 600).split()[start : start + 100])
        for start in range(0, 400, 8)
    ]
    long_text = generate_text(3, 60_000)
    boundary_texts = ["a b c d e f g h i", "a b c d e f g h", "A B", "a  b"]
    texts = [
        *edited_variants,
        *sliding_windows,
        *[generate_text(4)] * 60,
        long_text,
        replace_words(long_text, 0, 50),
        *boundary_texts,
        *EDGE_CASE_TEXTS,
    ]
    result_df = find_near_duplicates(
        with_conflicting_columns(with_duplicate_and_null_ids(documents(spark, texts))),
        NearDedupConfig(block_rows=8),
    )
    assert_rows_equal(result_df, compute_reference_clusters(dict(enumerate(texts))))


def test_boilerplate_causes_no_bucket_skew_or_missed_near_duplicates(
    spark, monkeypatch
):
    boilerplate = generate_text(0, 150)
    texts = [f"{boilerplate} {generate_text(seed, 50)}" for seed in range(1, 300)] + [
        f"{boilerplate} {generate_text(n, n)}" for n in range(1, 9)
    ]
    texts += [replace_words(text, 0, 2) for text in texts[:20]]
    max_group_sizes = []

    def link_groups_spy(members, *args):
        max_group_sizes.append(
            members.groupBy("group").count().agg(F.max("count")).first()[0]
        )
        return link_groups(members, *args)

    monkeypatch.setattr(near_dedup, "link_groups", link_groups_spy)
    assert_rows_equal(
        find_near_duplicates(documents(spark, texts), NearDedupConfig(crowd=16)),
        compute_reference_clusters(dict(enumerate(texts))),
    )
    assert max_group_sizes[0] <= 16


def test_keeps_min_id_per_cluster_and_preserves_columns(spark):
    docs = with_conflicting_columns(
        documents(
            spark,
            [
                generate_text(1),
                generate_text(2),
                replace_words(generate_text(1), 0, 1),
                replace_words(generate_text(2), 0, 30),
            ],
        )
    )
    assert_rows_equal(drop_near_duplicates(docs), docs.where(F.col("doc_id") != 2))


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("elements", "scale"), [(3, 0.01), (50, 1), (40, 300), (20_000, 2)]
)
def test_signatures_approximate_weighted_jaccard(elements, scale):
    rng = np.random.default_rng(elements)
    weights = rng.random((2, elements)) * scale
    element_ids = np.tile(rng.integers(0, 2**63, elements).astype(np.uint64), 2)
    signatures = compute_signatures(
        WeightedSets(np.repeat([0, 1], elements), element_ids, weights.ravel(), 2),
        4_000,
    )
    assert estimate_pairwise_jaccard(signatures)[0, 1] == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.03
    )


def test_signature_is_independent_of_other_rows_in_batch():
    texts = pa.array(
        [generate_text(1), "", generate_text(2, 3), generate_text(3, 2_000)]
    )
    unbatched_signatures = [
        compute_signatures(weighted_shingles(texts[index : index + 1], 5), 125)[0]
        for index in range(len(texts))
    ]
    assert (
        compute_signatures(weighted_shingles(texts, 5), 125) == unbatched_signatures
    ).all()


def test_pairwise_jaccard_matches_reference():
    rng = np.random.default_rng(0)
    texts = [
        " ".join(rng.choice(["a", "b"], num_words))
        for num_words in (0, 3, 8, 40, 41, 300)
    ] + [generate_text(1, 9_000)] * 2
    expected = [
        [
            compute_reference_similarity(
                compute_reference_shingles(left), compute_reference_shingles(right)
            )
            for right in texts
        ]
        for left in texts
    ]
    assert compute_pairwise_jaccard(pa.array(texts), 5) == pytest.approx(
        np.array(expected)
    )
