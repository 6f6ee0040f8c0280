from __future__ import annotations

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from custview.llm.documents import exclude_ids
from custview.llm.exact_dedup import (
    EXACT_DUPLICATES_SQL,
    drop_exact_duplicates,
    find_exact_duplicates,
    build_duplicate_key_filter,
)
from custview.llm.queries import exact_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    documents,
    generate_text,
    with_duplicate_and_null_ids,
)
from tests.support import assert_rows_equal, collect_tuples

TEXTS = [
    "a b",
    "ab",
    "a  b",
    "a\x0b\x0cb",
    "a b",
    "AB",
    *EDGE_CASE_TEXTS,
    *[generate_text(1, 50_000)] * 2,
    *["often"] * 300,
]


def run_reference_sql(table: pa.Table) -> pa.Table:
    with duckdb.connect() as conn:
        conn.register("documents", table)
        return pa.table(conn.sql(EXACT_DUPLICATES_SQL))


def test_sample_corpus_matches_reference_sql(spark, medium_dir):
    assert_rows_equal(
        exact_duplicate_groups(spark, medium_dir),
        run_reference_sql(pq.read_table(f"{medium_dir}/documents.parquet")),
    )


def test_edge_cases_ties_and_large_group_match_reference_sql(spark, unusual_session):
    docs = documents(spark, TEXTS)
    assert_rows_equal(
        find_exact_duplicates(
            with_conflicting_columns(with_duplicate_and_null_ids(docs))
        ),
        run_reference_sql(docs.toArrow()),
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = with_conflicting_columns(
        documents(spark, ["a b", "a  b", "a\t b", "c", None, ""])
    )
    assert_rows_equal(
        drop_exact_duplicates(docs.union(docs)),
        docs.where(F.col("doc_id").isin(1, 3, 4)),
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(("max_bytes", "most_suspects"), [(2**20, 20_400), (1, 40_000)])
def test_duplicate_key_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, max_bytes, most_suspects
):
    df = spark.range(50_000).union(spark.range(10_000))
    key_filter = build_duplicate_key_filter(df, F.col("id"), max_bytes)
    candidates_df, unique_df = key_filter.split(df, F.col("id"))
    assert unique_df.agg(F.min("id")).first()[0] >= 10_000
    assert 60_000 - unique_df.count() == candidates_df.count() <= most_suspects
    assert key_filter.bitmaps.count() * 4096 <= max(max_bytes, 4096)


def test_unique_rows_plan_has_no_shuffle_or_python_udf(spark):
    df = spark.range(1_000)
    _, unique_df = build_duplicate_key_filter(df, F.col("id")).split(df, F.col("id"))
    plan = unique_df._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan and "Python" not in plan


def test_exclude_ids_drops_matching_documents(spark):
    docs = spark.range(5_000).select(F.col("id").cast("int").alias("doc_id"))
    excluded_ids_df = spark.range(0, 5_000, 2).toDF("doc_id")
    assert sorted(collect_tuples(exclude_ids(docs, excluded_ids_df))) == [
        (doc_id,) for doc_id in range(1, 5_000, 2)
    ]
