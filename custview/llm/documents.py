"""Column expressions and id-based filters shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custview.operators.bloom import BloomFilter, bloom_filter_join
from custview.workspace import stage

# ASCII whitespace characters used as word delimiters.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with an empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def select_docs_with_id(docs: DataFrame, **columns: Column) -> DataFrame:
    """Select ``doc_id`` and the given columns from rows with a non-null id."""
    aliased_cols = [expr.alias(name) for name, expr in columns.items()]
    return docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("bigint").alias("doc_id"), *aliased_cols
    )


def split_by_ids(docs: DataFrame, ids_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split documents into possible matches and definite non-matches using a Bloom filter on ``doc_id``.

    The filter is built from ``ids_df``, which should be cheap to scan.
    """
    doc_id = F.col("doc_id").cast("bigint")
    return BloomFilter.of_keys(ids_df, doc_id).split(docs, doc_id)


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep one row per ``doc_id`` and all rows with a null id. Only texts of candidate duplicates are shuffled."""
    duplicate_ids_df = stage(
        select_docs_with_id(docs).groupBy("doc_id").count().where(F.col("count") > 1)
    )
    if duplicate_ids_df.isEmpty():
        return docs
    candidates_df, unique_df = split_by_ids(
        docs.where(F.isnotnull("doc_id")), duplicate_ids_df
    )
    return unique_df.union(candidates_df.dropDuplicates(["doc_id"])).union(
        docs.where(F.isnull("doc_id"))
    )


def exclude_ids(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` is in ``ids_df``. A Bloom filter anti join avoids shuffling most of the text."""
    return bloom_filter_join(
        docs, stage(ids_df.select("doc_id")), ["doc_id"], "left_anti"
    )


def bounded_sample(df: DataFrame, size: int) -> DataFrame:
    """Sample up to ``size`` rows, choosing those with the smallest hashes. Scans ``df`` twice.

    A plain top-k would send ``size`` rows from every task to a single task, so rows are pre-filtered by hash.
    """
    row_hash = F.xxhash64(*df.columns)
    fraction = (2 * size + 100) / max(df.count(), 1)
    return df.where(row_hash / 2.0**64 + 0.5 <= fraction).orderBy(row_hash).limit(size)


def evaluate_once(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Return ``fn(value)``, evaluating ``value`` once even if ``fn`` uses it repeatedly or inside array functions."""
    return F.transform(F.array(value), lambda x: fn(x))[0]
