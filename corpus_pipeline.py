"""Corpus preparation pipeline: quality filtering, exact and near deduplication, source mixing and tokenization.

Each stage takes the session, the previous stage's output and the input table directory. ``run`` checkpoints every
stage to Parquet, so a lost executor recomputes at most part of one stage, and a restarted job at most one stage.

Null, empty and blank texts are dropped in the first stage, and long texts are not truncated. Duplicate rows count as
one document, and ties are broken by the lowest id. Rows with a null id can't be evaluated; they pass the filters but
are excluded from the mix. A null source is treated as a separate source. All other columns pass through unchanged,
including nulls, except that ``token_ids`` and ``n_tokens`` are overwritten. Empty input produces empty output.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custview.llm.bpe import encode_documents
from custview.llm.exact_dedup import drop_exact_duplicates
from custview.llm.near_dedup import drop_near_duplicates
from custview.llm.quality import drop_low_quality
from custview.llm.queries import (
    default_mix,
    load_default_vocabulary,
    read_good_document_ids,
    read_corpus_table,
)
from custview.sinks.tables import VersionedFolder
from custview.workspace import FAST_WRITE_PARQUET_OPTIONS, new_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by importance resampling, using those labelled as good as the target distribution."""
    return drop_low_quality(docs, read_good_document_ids(spark, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near duplicates (five-word shingle similarity >= 0.8) and keep the lowest id in each cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its word budget. Upsampled documents get one row per epoch."""
    return default_mix(docs).documents()


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its byte-level BPE ``token_ids`` and add the token count."""
    encoded_df = encode_documents(docs, load_default_vocabulary())
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("bigint"))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, which must also contain ``labels``.

    Each stage writes to a subdirectory named after it, under ``out_dir`` or a new directory in the shared workspace.
    A rerun with the same two paths resumes after the last completed stage. Changes to the input tables are not
    detected, so use a new ``out_dir`` for new data.
    """
    output_root = out_dir or new_folder(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir)
    input_path = sf_dir
    for name, stage_fn in STAGES:
        # Checkpoints are keyed by a hash of the input path, so rerunning a stage invalidates all downstream stages.
        checkpoints, input_hash = (
            VersionedFolder(spark, f"{output_root}/{name}"),
            sha256(input_path.encode()).hexdigest()[:16],
        )
        if all(version.load != input_hash for version in checkpoints.versions()):
            with checkpoints.new_version(input_hash, full=True) as path:
                stage_fn(spark, docs, sf_dir).write.options(
                    **FAST_WRITE_PARQUET_OPTIONS
                ).parquet(path)
        input_path = checkpoints.versions()[-1].path
        docs = spark.read.parquet(input_path)
    return docs
