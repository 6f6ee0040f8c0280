"""Select documents that resemble a target corpus using importance resampling.

Two bag-of-n-grams generative models are fitted on hashed unigrams and bigrams: one on the target documents and one on
the full raw corpus. A document's importance weight is its likelihood ratio under the two. Adding Gumbel noise to the
log weights and taking the top k samples k documents without replacement, in proportion to their weights (Xie et al.,
"Data Selection for Language Models via Importance Resampling", 2023). Very little text is shuffled.

The paper scores fixed-length passages. This module scores whole documents and normalizes their log ratios to a fixed
length. Otherwise a slight bias in the target, e.g. against a language, would reject every long document.

Each group of exact or near-duplicates counts once during fitting, and counts as a target if any member is one. Without
deduplication, a large unlabelled group would make its own n-grams look typical of raw text and be rejected entirely,
regardless of quality. Each member is still scored and sampled individually.

Texts are not truncated. Null, empty and blank texts have no n-grams, so they get weight 0 and are never sampled. Rows
with the same id count once during fitting and share one keep/drop decision. Rows with a null id are not scored. If
there are no target documents, all non-blank documents have equal weight and are kept by default.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custview.llm.arrays import (
    RaggedArray,
    sorted_span_hashes,
    run_start_mask,
    splitmix64,
    ranges,
    split_batches,
    token_hashes,
)
from custview.llm.documents import (
    WHITE_SPACE,
    bounded_sample,
    select_docs_with_id,
    deduplicate_by_id,
    text_or_empty,
    exclude_ids,
)
from custview.operators.ordered import partition_by_range, running_count
from custview.session import register_pickle_by_value
from custview.workspace import stage

BUCKETS = 2**16
MAX_TARGET_DOCUMENTS = 200_000
PASSAGE_NGRAMS = 256
# The default sample size is the number of documents whose average n-gram is at least 75% as likely in target text as in
# raw text.
PLAUSIBLE_LOG_WEIGHT = PASSAGE_NGRAMS * math.log(0.75)

# Pseudocount that smooths each bucket of the target model towards the raw model.
_PRIOR_COUNT = 10.0
# Sentinel for a token equal to the previous one, so that repetition maps to the same feature for every word.
_DITTO = 0
# Tokens are runs of alphanumeric characters or runs of symbols. Non-ASCII bytes count as letters.
_BYTE_CLASSES = np.array(
    [
        0 if chr(byte) in WHITE_SPACE else 1 if byte > 127 or chr(byte).isalnum() else 2
        for byte in range(256)
    ],
    np.uint8,
)
# Duplicates are detected with MinHash LSH over token shingles. Identical texts share every band, and texts with a
# Jaccard similarity of 0.8 share at least one with probability 0.998.
_SHINGLE_TOKENS = 5
_BANDS, _BAND_HASHES = 12, 4
_MULTIPLIERS = (
    splitmix64(np.arange(_BANDS * _BAND_HASHES, dtype=np.uint64)) | 1
).reshape(_BANDS, _BAND_HASHES)

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class ImportanceModel:
    """Log ratio of target to raw probability for each n-gram hash bucket."""

    log_ratios: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        target_ids: DataFrame,
        num_buckets: int = BUCKETS,
        max_target_documents: int = MAX_TARGET_DOCUMENTS,
    ) -> ImportanceModel:
        """Fit the target and raw models in one pass over the corpus.

        Args:
            docs: Raw corpus, counted in full. If it may contain duplicates, apply ``deduplicate_training_docs`` first.
            target_ids: ``doc_id`` values of the documents labelled as high quality.
            num_buckets: Number of hash buckets per model. Bounds task memory and the data collected to the driver.
            max_target_documents: Maximum size of the random sample used to fit the target model. Also bounds the
                broadcast of target ids.
        """

        def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(2 * num_buckets, np.int64)
            for batch in split_batches(batches, "text"):
                row_indices, bucket_ids = hashed_ngrams(batch["text"], num_buckets)
                np.add.at(
                    counts,
                    bucket_ids
                    + num_buckets * np.asarray(batch["is_target"])[row_indices],
                    1,
                )
            non_target, target = counts.reshape(2, num_buckets)
            seen_buckets = np.flatnonzero(non_target + target)
            yield pa.record_batch(
                {
                    "bucket": seen_buckets,
                    "raw": (non_target + target)[seen_buckets],
                    "target": target[seen_buckets],
                }
            )

        flagged_docs = _with_target_flag(docs, target_ids, max_target_documents).drop(
            "doc_id"
        )
        by_bucket = flagged_docs.mapInArrow(
            count_ngrams, "bucket bigint, raw bigint, target bigint"
        ).groupBy("bucket")
        seen_buckets, *totals = (
            column.to_numpy()
            for column in by_bucket.sum("raw", "target").toArrow().columns
        )
        raw, target = np.zeros((2, num_buckets))
        raw[seen_buckets], target[seen_buckets] = totals
        expected = raw * (target.sum() / max(raw.sum(), 1))
        return cls(np.log((target + _PRIOR_COUNT) / (expected + _PRIOR_COUNT)))

    def weigh(self, docs: DataFrame) -> DataFrame:
        """Compute importance weights, returning ``doc_id``, ``n_ngrams`` and ``log_weight`` for each document."""
        log_ratios = self.log_ratios

        def compute_log_weights(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches, "text"):
                row_indices, bucket_ids = hashed_ngrams(batch["text"], len(log_ratios))
                ngram_counts = np.bincount(row_indices, minlength=len(batch))
                mean_log_ratios = np.bincount(
                    row_indices, log_ratios[bucket_ids], len(batch)
                ) / np.maximum(ngram_counts, 1)
                log_weights = np.where(
                    ngram_counts > 0, PASSAGE_NGRAMS * mean_log_ratios, -np.inf
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "n_ngrams": ngram_counts,
                        "log_weight": log_weights,
                    }
                )

        texts = select_docs_with_id(docs, text=text_or_empty())
        return texts.mapInArrow(
            compute_log_weights, "doc_id bigint, n_ngrams bigint, log_weight double"
        ).distinct()


def hashed_ngrams(texts: pa.Array, num_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and bucket of each unigram and bigram. Case is preserved, as all caps signals low quality."""
    tokens = token_hashes(RaggedArray.of_texts(texts), _BYTE_CLASSES)
    row_indices = tokens.row_numbers()
    is_row_start = tokens.opens_row()
    unigrams = np.where(
        run_start_mask(tokens.values) | is_row_start, tokens.values, _DITTO
    )
    bigram_ends = np.flatnonzero(~is_row_start)
    bigrams = splitmix64(splitmix64(unigrams[bigram_ends - 1]) + unigrams[bigram_ends])
    return np.concatenate([row_indices, row_indices[bigram_ends]]), (
        np.concatenate([unigrams, bigrams]) % num_buckets
    ).astype(np.intp)


def gumbel_top_k(weights: DataFrame, k: int | None = None, seed: int = 0) -> DataFrame:
    """Add each document's sampling ``rank`` and a ``kept`` flag for the top ``k``.

    The noise is derived from a hash of the id, so reruns are deterministic. Ties go to the lower id. ``k`` defaults to
    the number of documents that reach ``PLAUSIBLE_LOG_WEIGHT``, which filters the corpus rather than downsampling it.
    """
    weights = stage(weights.select("doc_id", "n_ngrams", "log_weight"))
    log_weight = F.col("log_weight")
    if k is None:
        k = weights.where(log_weight >= PLAUSIBLE_LOG_WEIGHT).count()
    partitioned = partition_by_range(
        weights,
        by=[],
        order=[-(log_weight + _gumbel_noise(F.col("doc_id"), seed)), "doc_id"],
    )
    ranked = partitioned.looking_back(rank=running_count(F.lit(True))).rows()
    return ranked.withColumn("kept", (F.col("rank") <= k) & (F.col("n_ngrams") > 0))


def resample_by_importance(
    docs: DataFrame, target_ids: DataFrame, k: int | None = None, seed: int = 0
) -> DataFrame:
    """Fit, score and sample. Return ``doc_id``, ``n_ngrams``, ``log_weight``, ``rank`` and ``kept`` per document."""
    return gumbel_top_k(
        ImportanceModel.fit(
            deduplicate_training_docs(docs, target_ids), target_ids
        ).weigh(docs),
        k,
        seed,
    )


def drop_low_quality(
    docs: DataFrame, target_ids: DataFrame, k: int | None = None, seed: int = 0
) -> DataFrame:
    """Drop the documents rejected by ``resample_by_importance``."""
    return exclude_ids(
        docs, resample_by_importance(docs, target_ids, k, seed).where(~F.col("kept"))
    )


def deduplicate_training_docs(docs: DataFrame, target_ids: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text`` for fitting, deduplicated by LSH band. Prefer targets, then the minimum id."""

    def add_band_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            yield batch.select(["doc_id", "is_target"]).append_column(
                "bands", _compute_band_hashes(batch["text"]).to_lists()
            )

    texts = deduplicate_by_id(select_docs_with_id(docs, text=text_or_empty()))
    signatures = _with_target_flag(texts, target_ids).mapInArrow(
        add_band_hashes, "doc_id bigint, is_target boolean, bands array<bigint>"
    )
    preferred_id = F.coalesce(
        F.min(F.when(F.col("is_target"), F.col("doc_id"))), F.min("doc_id")
    )
    band_representatives = (
        signatures.withColumn("band", F.explode("bands"))
        .groupBy("band")
        .agg(preferred_id.alias("doc_id"))
    )
    canonical_ids = (
        band_representatives.groupBy("doc_id").count().where(F.col("count") == _BANDS)
    )
    # Most documents are not duplicates, so there are too many canonical ids to broadcast.
    return exclude_ids(
        texts,
        texts.select("doc_id").join(canonical_ids.hint("merge"), "doc_id", "left_anti"),
    )


def _with_target_flag(
    docs: DataFrame,
    target_ids: DataFrame,
    max_target_documents: int = MAX_TARGET_DOCUMENTS,
) -> DataFrame:
    sample = bounded_sample(
        select_docs_with_id(target_ids).distinct(), max_target_documents
    )
    return (
        select_docs_with_id(docs, text=text_or_empty())
        .join(
            F.broadcast(sample.withColumn("is_target", F.lit(True))), "doc_id", "left"
        )
        .withColumn("is_target", F.col("is_target").isNotNull())
    )


def _compute_band_hashes(texts: pa.Array) -> RaggedArray:
    """Compute one hash per LSH band for each text. A text shorter than one shingle is treated as a single shingle."""
    tokens = token_hashes(RaggedArray.of_texts(texts), _BYTE_CLASSES)
    shingle_counts = np.maximum(tokens.lengths - _SHINGLE_TOKENS + 1, 1)
    starts = ranges(tokens.offsets[:-1], shingle_counts)
    shingle_offsets = np.cumsum(shingle_counts) - shingle_counts
    ends = np.minimum(
        starts + _SHINGLE_TOKENS, np.repeat(tokens.offsets[1:], shingle_counts)
    )
    shingles = sorted_span_hashes(tokens.values, starts, ends)
    bands = np.zeros((len(texts), _BANDS), np.uint64)
    for (band, _), multiplier in np.ndenumerate(_MULTIPLIERS):
        bands[:, band] = splitmix64(
            bands[:, band] + np.minimum.reduceat(shingles * multiplier, shingle_offsets)
        )
    return RaggedArray.of_lengths(
        bands.ravel().view(np.int64), np.full(len(texts), _BANDS)
    )


def _gumbel_noise(doc_id: Column, seed: int) -> Column:
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit("gumbel"), F.lit(seed), doc_id), 12) + 0.5
    ) / float(2**52)
    return -F.log(-F.log(uniform))
