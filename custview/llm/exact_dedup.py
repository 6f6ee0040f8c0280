"""Exact deduplication with a two-pass Bloom filter, using only DataFrame functions.

Each text is hashed once. The first pass finds the filter cells that are hit more than once. In the second pass, a hash
that maps to any other cell is known to be unique and skips the shuffle. The remaining candidates are shuffled and
grouped by their full SHA-256, so Bloom filter false positives affect performance but not correctness.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custview.llm.documents import (
    WHITE_SPACE,
    select_docs_with_id,
    deduplicate_by_id,
    text_or_empty,
    exclude_ids,
)
from custview.operators.bloom import (
    MAX_FILTER_BYTES,
    BloomFilter,
    blocks_for_set_cells,
    blocks_for_total_cells,
    hash_to_cells,
)
from custview.operators.skew import skew_aware_join
from custview.workspace import StagingArea, stage

# Cell counts are stored in a sparse table, so a larger filter does not increase the cost of counting.
COUNTING_CELLS_PER_ROW = 64

# DuckDB SQL equivalent of ``find_exact_duplicates``.
EXACT_DUPLICATES_SQL = r"""
SELECT doc_id,
       first_value(doc_id) OVER best_first AS keep_id,
       count(*) OVER (PARTITION BY bare) AS group_size,
       row_number() OVER best_first = 1 AS kept,
       sha256(bare) AS text_sha256
FROM (SELECT doc_id, coalesce(text, '') AS whole, regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g') AS bare
      FROM documents)
WINDOW best_first AS (PARTITION BY bare ORDER BY length(whole) DESC, doc_id)
"""


def find_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group.

    Texts are duplicates if they are identical after removing all ASCII whitespace, so null, empty and blank texts form
    one group. The longest original text is kept, with ties broken by lowest id. Rows with the same id count as one
    document, rows with a null id are excluded, and other columns are ignored. Texts are always hashed in full.

    Returns:
        ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``, the hash of the text without whitespace.
    """
    text = text_or_empty()
    hashes_df = stage(
        select_docs_with_id(
            docs,
            n_chars=F.length(text),
            digest=F.unhex(F.sha2(_remove_whitespace(text), 256)),
        )
    )
    duplicate_filter = build_duplicate_key_filter(
        hashes_df, F.col("digest"), max_filter_bytes
    )
    candidates_df, unique_df = duplicate_filter.split(hashes_df, F.col("digest"))

    candidates_df = stage(candidates_df.distinct())
    groups_df = candidates_df.groupBy("digest").agg(
        F.min(F.struct(-F.col("n_chars"), "doc_id"))["doc_id"].alias("keep_id"),
        F.count("*").alias("group_size"),
    )
    singletons_df = unique_df.withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("bigint")}
    )
    return singletons_df.unionByName(
        skew_aware_join(candidates_df, groups_df, ["digest"])
    ).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return one row per document kept by ``find_exact_duplicates``, plus all rows with a null id."""
    return exclude_ids(
        deduplicate_by_id(docs),
        find_exact_duplicates(docs, max_filter_bytes).where(~F.col("kept")),
    )


def build_duplicate_key_filter(
    df: DataFrame, key: Column, max_bytes: int = MAX_FILTER_BYTES
) -> BloomFilter:
    """Build a Bloom filter containing every duplicate key from the cells hit more than once (the first pass).

    The counting filter grows with the row count and stays distributed. Only cells hit more than once are folded into
    the broadcast filter, so its size scales with the number of duplicate keys.
    """
    num_blocks = blocks_for_total_cells(df.count() * COUNTING_CELLS_PER_ROW)
    cell_counts_df = hash_to_cells(df, key, num_blocks).groupBy("block", "cell").count()
    with StagingArea(df.sparkSession) as staging:
        collisions_df = staging.stage(
            cell_counts_df.where(F.col("count") > 1).drop("count")
        )
        return BloomFilter.of_cells(
            collisions_df,
            min(num_blocks, blocks_for_set_cells(collisions_df.count(), max_bytes)),
        )


def _remove_whitespace(text: Column) -> Column:
    """Remove ASCII whitespace. Literal replacements work on bytes; a regex would decode and re-encode every text."""
    return reduce(
        lambda acc, char: F.replace(acc, F.lit(char), F.lit("")), WHITE_SPACE, text
    )
