"""Queries that run the corpus operators on a directory of Parquet tables with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custview.frames import with_columns_evaluated_once
from custview.llm.bpe import Vocabulary, decode_documents, encode_documents
from custview.llm.exact_dedup import find_exact_duplicates
from custview.llm.main_text import extract_main_text
from custview.llm.matches import format_spans
from custview.llm.mixing import MixPlan, plan_mix, round_robin_weights
from custview.llm.near_dedup import find_near_duplicates
from custview.llm.personal_data import find_personal_data
from custview.llm.quality import resample_by_importance
from custview.llm.substring_dedup import remove_repeated_substrings
from custview.sizing import MIB, repartition_small_input
from custview.sources.tables import table_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
SOURCE_WEIGHTS = (5, 2, 1)
# PII kinds that are reported regardless of context.
BASE_PII_KINDS = ("email", "ip", "card", "phone")


def read_corpus_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str = "documents",
    partition_key: str = "doc_id",
) -> DataFrame:
    """Read a table, repartitioning a single small file by ``partition_key`` so it isn't processed by just one task."""
    df = spark.read.parquet(table_path(data_dir, table_name))
    return (
        repartition_small_input(df, partition_key, MIB)
        if len(df.inputFiles()) == 1
        else df
    )


def read_good_document_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``doc_id`` of each document marked as high quality in the ``labels`` table."""
    return (
        spark.read.parquet(table_path(data_dir, "labels"))
        .where(F.col("quality") == 1)
        .select("doc_id")
    )


def load_default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the multilingual 50k vocabulary from ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    return Vocabulary.read(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def default_mix(docs: DataFrame) -> MixPlan:
    """Plan a corpus-sized mix with round-robin source weights of 5, 2 and 1 and at most three epochs per source."""
    return plan_mix(docs, round_robin_weights(SOURCE_WEIGHTS), share=1.0, max_epochs=3)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's span count per base PII kind, a digest of those spans, and the list of all spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    detections = with_columns_evaluated_once(
        find_personal_data(read_corpus_table(spark, data_dir)),
        {"found": F.col("spans")},
    )
    return detections.select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_PII_KINDS
        ],
        F.sha2(format_spans(filter_spans(*BASE_PII_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document with the same text, ignoring whitespace differences."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir))


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight and ``kept`` flag, with documents labelled high quality as the target."""
    return resample_by_importance(
        read_corpus_table(spark, data_dir), read_good_document_ids(spark, data_dir)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the default mix takes from each document."""
    return default_mix(read_corpus_table(spark, data_dir)).amounts()


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages", "page_id"))


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate class, using five-word shingles and a minimum similarity of 0.8."""
    return find_near_duplicates(read_corpus_table(spark, data_dir))


def repeated_substring_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bytes removed per document by 400-byte substring deduplication, and a digest of what remains."""
    return remove_repeated_substrings(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded bytes."""
    vocabulary = load_default_vocabulary(tokenizer_dir)
    encoded = encode_documents(
        read_corpus_table(spark, data_dir).select("doc_id", "text"), vocabulary
    )
    return decode_documents(encoded, vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
