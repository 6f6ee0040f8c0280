from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from custview.llm import quality
from custview.llm.exact_dedup import drop_exact_duplicates
from custview.llm.queries import read_good_document_ids, read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    with_conflicting_columns,
    documents,
    replace_words,
    generate_text,
    with_duplicate_and_null_ids,
)
from tests.support import assert_rows_equal, collect_tuples

# Text deliberately corrupted with uppercasing, symbols and repeated words.
LOW_QUALITY_TEXTS = [
    corrupted_text
    for seed in range(100, 110)
    for corrupted_text in (
        generate_text(seed).upper().replace(" ", "!! "),
        generate_text(seed).replace(" ", "$$$ "),
        f"{generate_text(seed, 1)} " * 99,
    )
]


def create_doc_ids_df(spark, num_docs: int):
    return spark.range(num_docs).toDF("doc_id")


def test_predictions_match_held_out_labels(spark, medium_dir):
    train_ids_df = read_good_document_ids(spark, medium_dir).where(
        F.col("doc_id") % 2 == 0
    )
    results = collect_by_id(
        quality.resample_by_importance(
            read_corpus_table(spark, medium_dir), train_ids_df
        )
    )
    held_out_rows = [
        row
        for row in pq.read_table(f"{medium_dir}/labels.parquet").to_pylist()
        if row["doc_id"] % 2
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    results[row["doc_id"]]["kept"] == label
                    for row in held_out_rows
                    if row["quality"] == label
                ]
            )
            >= 0.98
        )


def test_distributed_weights_match_local_reference(spark):
    texts = [generate_text(seed) for seed in range(20)] + LOW_QUALITY_TEXTS
    row_indices, buckets = quality.hashed_ngrams(pa.array(texts), 512)
    raw_counts = np.bincount(buckets, minlength=512)
    target_counts = np.bincount(buckets[row_indices < 10], minlength=512)
    log_ratios = np.log(
        (target_counts + 10)
        / (raw_counts * target_counts.sum() / raw_counts.sum() + 10)
    )
    expected = [
        (
            n,
            (row_indices == n).sum(),
            256 * log_ratios[buckets[row_indices == n]].mean(),
        )
        for n in range(len(texts))
    ]
    docs = documents(spark, texts).repartition(5)
    assert_rows_equal(
        quality.ImportanceModel.fit(docs, create_doc_ids_df(spark, 10), 512).weigh(
            docs
        ),
        expected,
    )


def test_gumbel_top_k_samples_exactly_k_rows_by_weight(spark):
    is_high_weight = F.col("doc_id") % 2 == 1
    weights_df = create_doc_ids_df(spark, 40_000).withColumns(
        {
            "n_ngrams": F.lit(1),
            "log_weight": F.when(is_high_weight, math.log(3)).otherwise(0.0),
        }
    )
    sampled_df = quality.gumbel_top_k(weights_df, 2_000).where("kept").select("doc_id")
    assert sampled_df.count() == 2_000
    assert sampled_df.where(is_high_weight).count() == pytest.approx(1_490, abs=70)
    assert_rows_equal(
        sampled_df,
        quality.gumbel_top_k(weights_df.repartition(3), 2_000)
        .where("kept")
        .select("doc_id"),
    )


def test_drops_only_low_quality_and_empty_texts(spark, unusual_session):
    clean_texts = [generate_text(seed) for seed in range(60)] + [
        generate_text(60, 30_000)
    ]
    docs = with_conflicting_columns(
        with_duplicate_and_null_ids(
            documents(spark, [*clean_texts, *LOW_QUALITY_TEXTS * 4, None, "", " \n"])
        )
    )
    filtered_df = quality.drop_low_quality(
        docs, create_doc_ids_df(spark, 61).where(F.col("doc_id") % 2 == 0)
    )
    assert_rows_equal(
        filtered_df,
        docs.where(F.isnull("doc_id") | (F.col("doc_id") < len(clean_texts))),
    )


def test_filter_then_dedup_keeps_one_of_many_unlabelled_clean_duplicates(spark):
    clean_texts = [generate_text(seed) for seed in range(300)]
    docs = documents(
        spark,
        [
            *clean_texts,
            *LOW_QUALITY_TEXTS,
            *(clean_texts[299] + " " * n for n in range(165)),
        ],
    )
    deduplicated_df = drop_exact_duplicates(
        quality.drop_low_quality(docs, create_doc_ids_df(spark, 150))
    )
    assert sorted(
        text.strip() for (text,) in collect_tuples(deduplicated_df.select("text"))
    ) == sorted(clean_texts)


def test_keeps_large_unlabelled_group_of_clean_near_duplicates(spark):
    clean_texts = [generate_text(seed) for seed in range(300)] + [
        replace_words(generate_text(299), seed, 2) for seed in range(165)
    ]
    filtered_df = quality.drop_low_quality(
        documents(spark, [*clean_texts, *LOW_QUALITY_TEXTS]),
        create_doc_ids_df(spark, 150),
    )
    assert sorted(collect_by_id(filtered_df)) == list(range(len(clean_texts)))


def test_training_dedup_prefers_labelled_document_and_drops_duplicate_rows(spark):
    docs = with_duplicate_and_null_ids(
        documents(
            spark,
            [
                generate_text(0),
                generate_text(1),
                generate_text(1),
                generate_text(1),
                generate_text(2),
                generate_text(2),
            ],
        )
    )
    assert_rows_equal(
        quality.deduplicate_training_docs(
            docs, spark.range(2, 3).toDF("doc_id")
        ).select("doc_id"),
        [(0,), (2,), (4,)],
    )


def test_empty_target_set_keeps_all_texts_with_tokens(spark):
    result_df = quality.resample_by_importance(
        with_duplicate_and_null_ids(documents(spark, EDGE_CASE_TEXTS)),
        create_doc_ids_df(spark, 0),
    )
    assert sorted(collect_tuples(result_df.select("doc_id", "kept"))) == [
        (n, n > 2) for n in range(len(EDGE_CASE_TEXTS))
    ]
    assert quality.drop_low_quality(
        documents(spark, []), create_doc_ids_df(spark, 3)
    ).isEmpty()
