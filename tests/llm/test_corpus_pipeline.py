from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

import corpus_pipeline
from custview.llm.bpe import decode_documents
from custview.llm.queries import load_default_vocabulary
from custview.workspace import stage
from tests.llm.corpus import (
    with_conflicting_columns,
    documents,
    replace_words,
    generate_text,
    load_document_texts,
    with_duplicate_and_null_ids,
)
from tests.support import assert_rows_equal, collect_dicts, create_df


def write_labels(spark, output_dir, good_ids) -> None:
    rows = [(doc_id, 1) for doc_id in good_ids]
    create_df(spark, "doc_id bigint, quality int", rows).write.parquet(
        f"{output_dir}/labels.parquet"
    )


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    clean_texts = [generate_text(seed) for seed in range(40)]
    # Add deliberately corrupted text, an exact duplicate and a near-duplicate.
    low_quality_texts = [
        generate_text(seed).upper().replace(" ", "!! ") for seed in range(50, 58)
    ] + [None, ""]
    texts = [
        *clean_texts,
        clean_texts[1],
        replace_words(clean_texts[2], 0, 1),
        *low_quality_texts,
    ]
    write_labels(spark, tmp_path, range(0, 40, 2))
    edge_case_columns = {
        "meta.tags": F.create_map(F.lit("a"), F.lit(1)),
        "Seen At": F.lit(None).cast("timestamp"),
    }
    docs = input_docs = with_conflicting_columns(
        with_duplicate_and_null_ids(documents(spark, texts, ["a", "b", None]))
    ).withColumns(edge_case_columns)

    ids_by_stage = []
    for _, transform in corpus_pipeline.STAGES[:-1]:
        docs = stage(transform(spark, docs, str(tmp_path)))
        assert docs.dtypes == input_docs.dtypes
        ids_by_stage.append({row["doc_id"] for row in collect_dicts(docs)} - {None})
    assert ids_by_stage[:3] == [set(range(42)), set(range(42)) - {40}, set(range(40))]

    word_counts = Counter()
    for row in collect_dicts(
        decode_documents(
            corpus_pipeline.encode_tokens(spark, docs, str(tmp_path)),
            load_default_vocabulary(),
        )
    ):
        word_counts[row["source"]] += len(row["decoded"].split())
        assert row["n_tokens"] == len(row["token_ids"])
    assert word_counts == {"a": 3_000, "b": 1_200, None: 600}


def test_sample_corpus_is_deduplicated_and_tokenized(spark, small_dir):
    texts = load_document_texts(small_dir)
    rows = collect_dicts(
        decode_documents(
            corpus_pipeline.run(spark, small_dir), load_default_vocabulary()
        )
    )
    assert all(texts[row["doc_id"]].startswith(row["decoded"].decode()) for row in rows)
    output_ids = {row["doc_id"] for row in rows}
    assert (
        len({re.sub(r"\s", "", texts[doc_id]) for doc_id in output_ids})
        == len(output_ids)
        > len(texts) / 2
    )


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    stage_calls = []

    def keep_first_two(_spark, docs, _sf_dir):
        stage_calls.append("first_two")
        return docs.where("doc_id < 2").withColumn("version", F.lit("own"))

    def fail_once(_spark, docs, _sf_dir):
        stage_calls.append("fails_once")
        return docs.where(
            F.assert_true(F.lit(stage_calls.count("fails_once") > 1)).isNull()
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first_two", keep_first_two), ("fails_once", fail_once)],
    )
    for corpus in ("abc", "xyz"):
        documents(spark, corpus).write.parquet(f"{tmp_path}/{corpus}/documents.parquet")

    def run_pipeline(corpus):
        return corpus_pipeline.run(
            spark, f"{tmp_path}/{corpus}", f"{tmp_path}/out"
        ).select("text", "version")

    with pytest.raises(SparkRuntimeException):
        run_pipeline("abc")
    assert_rows_equal(run_pipeline("abc"), [("a", "own"), ("b", "own")])
    assert stage_calls == ["first_two", "fails_once", "fails_once"]
    assert_rows_equal(run_pipeline("xyz"), [("x", "own"), ("y", "own")])


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_labels(spark, tmp_path, [])
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
