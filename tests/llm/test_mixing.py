from __future__ import annotations

import re
from collections import Counter

import pytest

from custview.llm.mixing import named_weights, plan_mix, round_robin_weights
from custview.llm.queries import default_mix, source_mix
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    with_conflicting_columns,
    documents,
    generate_text,
    load_document_texts,
    with_duplicate_and_null_ids,
)
from tests.support import assert_rows_equal, collect_dicts

TEXTS = [generate_text(seed, 5 + 7 * seed % 90) for seed in range(150)] + [
    *EDGE_CASE_TEXTS,
    generate_text(0, 20_000),
]
SOURCES = ["b", "Z", "b", None, "b", "é", "b", "", "b", "😀", "￮"]


def size(text: str | None) -> int:
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def compute_reference_targets(source_sizes: Counter) -> dict:
    sources = sorted(source_sizes, key=lambda source: (source is None, source or ""))
    weights = {source: (5, 2, 1)[index % 3] for index, source in enumerate(sources)}
    capped_targets = {}
    while True:
        words_per_weight = (source_sizes.total() - sum(capped_targets.values())) / sum(
            weights.values()
        )
        sources_over_cap = [
            source
            for source, weight in weights.items()
            if weight * words_per_weight > 3 * source_sizes[source]
        ]
        if not sources_over_cap:
            return capped_targets | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        for source in sources_over_cap:
            capped_targets[source] = 3 * source_sizes[source]
            del weights[source]


def assert_exact_mix(rows: list[dict], texts: dict[int, str | None]) -> None:
    assert sorted((row["doc_id"], row["size"]) for row in rows) == sorted(
        (doc_id, size(text)) for doc_id, text in texts.items()
    )
    source_sizes = Counter()
    sampled_sizes = Counter()
    truncated_counts = Counter()
    for row in rows:
        source_sizes[row["source"]] += row["size"]
        sampled_sizes[row["source"]] += row["taken"]
        truncated_counts[row["source"]] += row["taken"] % max(row["size"], 1) > 0
    targets = compute_reference_targets(source_sizes)
    for row in rows:
        assert (row["source_size"], row["target"]) == (
            source_sizes[row["source"]],
            pytest.approx(targets[row["source"]]),
        )
        assert 0 <= row["taken"] <= 3 * row["size"]
        assert abs(sampled_sizes[row["source"]] - row["target"]) <= 0.5
    assert max(truncated_counts.values()) <= 1


def test_sample_corpus_meets_per_source_targets(spark, medium_dir):
    assert_exact_mix(
        collect_dicts(source_mix(spark, medium_dir)), load_document_texts(medium_dir)
    )


def test_edge_case_mix_is_exact_and_documents_match_plan(spark, unusual_session):
    docs = with_conflicting_columns(
        with_duplicate_and_null_ids(documents(spark, TEXTS, SOURCES))
    )
    mix = default_mix(docs)
    allocations = collect_dicts(mix.amounts())
    mixed_df = mix.documents()
    assert_exact_mix(allocations, dict(enumerate(TEXTS)))
    assert any(row["target"] == 3 * row["source_size"] for row in allocations)

    assert mixed_df.columns == docs.columns
    word_counts = Counter()
    for row in collect_dicts(mixed_df):
        assert TEXTS[row["doc_id"]].startswith(row["text"]) and row["n_chars"] == len(
            row["text"]
        )
        word_counts[row["doc_id"]] += size(row["text"])
    assert word_counts == Counter({row["doc_id"]: row["taken"] for row in allocations})


def test_sampling_depends_on_seed_not_partitioning(spark):
    docs = documents(spark, ["one two"] * 40, ["a", "b"])
    source_weights = named_weights({"a": 1})
    baseline_df = plan_mix(docs, source_weights, share=0.25).amounts()
    assert_rows_equal(
        baseline_df, plan_mix(docs.repartition(7), source_weights, share=0.25).amounts()
    )
    assert collect_by_id(baseline_df) != collect_by_id(
        plan_mix(docs, source_weights, share=0.25, seed=1).amounts()
    )
    assert Counter(
        (row["source"], row["taken"]) for row in collect_dicts(baseline_df)
    ) == {("a", 2): 10, ("a", 0): 10, ("b", 0): 20}


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_words_returns_empty_mix(spark, texts):
    mix = default_mix(documents(spark, texts))
    assert [row["taken"] for row in collect_dicts(mix.amounts())] == [0] * len(texts)
    assert mix.documents().isEmpty()


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        round_robin_weights([1, -1])
