"""Near-duplicate detection using DartMinHash signatures and locality-sensitive hashing (LSH) with banding.

1. Compute a weighted signature per document. Documents with identical shingles collapse to one *representative*.
2. Representatives whose signatures match on a full band share an LSH bucket. Signatures are compared within each
   bucket, and pairs that might reach the threshold are merged into *candidate clusters*.
3. Only the texts in those clusters are shuffled, once each, and their exact similarities determine the edges.
4. The connected components of those edges are the near-duplicate classes.

Buckets and clusters of any size are processed in full, block by block; see ``group_links``. Shared boilerplate inflates
buckets with documents that are not near-duplicates, so those are first moved to smaller groups without losing any edge.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custview.frames import stacked
from custview.llm.arrays import RaggedArray, run_start_mask, splitmix64, split_batches
from custview.llm.dart_minhash import (
    estimate_pairwise_jaccard,
    compute_signatures,
    compute_pairwise_jaccard,
    weighted_shingles,
)
from custview.llm.documents import (
    select_docs_with_id,
    deduplicate_by_id,
    split_by_ids,
    text_or_empty,
    exclude_ids,
)
from custview.llm.group_links import BLOCK_ROWS, link_groups
from custview.operators.linking import connected_components
from custview.operators.skew import skew_aware_join
from custview.session import register_pickle_by_value
from custview.workspace import StagingArea, stage

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class NearDedupConfig:
    """Similarity and LSH settings for near-duplicate detection.

    With the defaults, the false negative rate is about 1 in 10,000 for a pair exactly at the threshold, and about 1 in
    two million at a similarity of 0.85. Pairs below the threshold are never linked.

    Attributes:
        shingle_words: Number of words per shingle.
        threshold: Minimum weighted Jaccard similarity for near-duplicates.
        bands: Number of LSH bands, each of which is a chance for two documents to share a bucket.
        band_width: Number of signature values per band, all of which must match.
        block_rows: Number of documents a task compares at once. Affects performance only.
        crowd: Document count above which a bucket is oversized or a shingle is frequent. Affects performance only.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 25
    band_width: int = 5
    block_rows: int = BLOCK_ROWS
    crowd: int = 16 * BLOCK_ROWS

    def sign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each document's shingle digest, LSH bucket keys and sketch (one byte per signature value)."""
        signature_length = self.bands * self.band_width
        for batch in split_batches(batches, "text"):
            shingles = weighted_shingles(batch["text"], self.shingle_words)
            signatures = compute_signatures(shingles, signature_length)
            weighted_hashes = splitmix64(
                shingles.elements + np.round(shingles.weights * 2**30).astype(np.uint64)
            )
            buckets = splitmix64(
                signatures.reshape(-1, self.band_width).sum(axis=1)
            ).view(np.int64)
            row_offsets = np.arange(len(batch) + 1)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "digest": np.add.reduceat(
                        weighted_hashes, np.flatnonzero(run_start_mask(shingles.sets))
                    ).view(np.int64),
                    "check": signatures.sum(axis=1).view(np.int64),
                    "buckets": RaggedArray(
                        buckets, row_offsets * self.bands
                    ).to_lists(),
                    "sketch": RaggedArray(
                        signatures.astype(np.uint8).ravel(),
                        row_offsets * signature_length,
                    ).to_binary(),
                }
            )

    def shingle(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield one row per document and shingle, with the shingle's fraction of the document's total weight."""
        for batch in split_batches(batches, "text"):
            doc_indices, shingle_hashes, weights, _ = weighted_shingles(
                batch["text"], self.shingle_words
            )
            shares = weights / np.bincount(doc_indices, weights)[doc_indices]
            yield pa.record_batch(
                {
                    "id": batch["doc_id"].take(doc_indices),
                    "key": shingle_hashes.view(np.int64),
                    "share": shares,
                }
            )

    def might_be_near(self, sketches: pa.Array) -> np.ndarray:
        """Flag pairs whose estimated similarity is at least the threshold minus four standard errors."""
        signature_length = self.bands * self.band_width
        min_similarity = self.threshold - 4 * math.sqrt(
            self.threshold * (1 - self.threshold) / signature_length
        )
        return (
            estimate_pairwise_jaccard(
                RaggedArray.of_texts(sketches).values.reshape(-1, signature_length)
            )
            >= min_similarity
        )

    def are_near(self, texts: pa.Array) -> np.ndarray:
        """Flag pairs of texts whose exact similarity is at least the threshold."""
        return compute_pairwise_jaccard(texts, self.shingle_words) >= self.threshold


def find_near_duplicates(
    docs: DataFrame, config: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Assign each document to a near-duplicate class.

    The full text is split on ASCII whitespace and compared in lowercase. Texts shorter than one shingle match only if
    their words are identical, so null, empty and blank texts form one class. The threshold is inclusive. Rows with the
    same id count as one document, rows with a null id are dropped, and other columns are ignored.

    Returns:
        ``doc_id``, ``class_id`` (the minimum id in the class), ``class_size`` and ``kept`` (true for that minimum id).
    """
    texts = select_docs_with_id(docs, text=text_or_empty())
    with StagingArea(docs.sparkSession) as staging:
        schema = "doc_id bigint, digest bigint, check bigint, buckets array<bigint>, sketch binary"
        signatures = staging.stage(texts.mapInArrow(config.sign, schema))
        fingerprints = signatures.select("doc_id", "digest", "check").distinct()
        exact_groups = fingerprints.groupBy("digest", "check").agg(
            F.min("doc_id").alias("id"), F.count("*").alias("copies")
        )
        exact_groups = staging.stage(exact_groups)

        representatives = signatures.withColumnRenamed("doc_id", "id").join(
            exact_groups, "id", "left_semi"
        )
        clusters = _find_candidate_clusters(
            texts, representatives.dropDuplicates(["id"]), config, staging
        )
        components = _verify_clusters(texts, clusters, config, staging)

        assignments = exact_groups.join(
            components, F.col("id") == F.col("child"), "left"
        )
        assignments = staging.stage(
            assignments.withColumn("class_id", F.coalesce("parent", "id"))
        )
        class_sizes = assignments.groupBy("class_id").agg(
            F.sum("copies").alias("class_size")
        )
        with_sizes = skew_aware_join(
            assignments, class_sizes, ["class_id"], spread_by=["id"]
        )
        members = skew_aware_join(
            fingerprints, with_sizes, ["digest", "check"], keys_like=signatures
        )
        is_canonical = F.col("doc_id") == F.col("class_id")
        return stage(
            members.select(
                "doc_id", "class_id", "class_size", is_canonical.alias("kept")
            )
        )


def drop_near_duplicates(
    docs: DataFrame, config: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Keep one row for the minimum id in each near-duplicate class, plus all rows with a null id."""
    return exclude_ids(
        deduplicate_by_id(docs),
        find_near_duplicates(docs, config).where(~F.col("kept")),
    )


def _find_candidate_clusters(
    texts: DataFrame,
    signatures: DataFrame,
    config: NearDedupConfig,
    staging: StagingArea,
) -> DataFrame:
    """Return the ``doc_id`` and ``group`` of each representative that might have a near-duplicate."""
    signatures = staging.stage(
        signatures.select("id", "buckets", F.col("sketch").alias("payload"))
    )
    entries = signatures.select("id", F.explode("buckets").alias("group"))
    shared_buckets = entries.groupBy("group").count().where(F.col("count") > 1)
    # Nearly all buckets are singletons, so filter those out before joining the signatures.
    entries = _regroup_oversized_buckets(
        staging.stage(skew_aware_join(entries, shared_buckets, ["group"])),
        texts,
        config,
        staging,
    )
    members = entries.join(signatures.drop("buckets"), "id")
    components = connected_components(
        link_groups(members, config.might_be_near, staging, config.block_rows)
    )
    nodes = components.select(
        F.explode(F.array("child", "parent")).alias("doc_id"),
        F.col("parent").alias("group"),
    )
    return staging.stage(nodes.distinct())


def _regroup_oversized_buckets(
    entries: DataFrame, texts: DataFrame, config: NearDedupConfig, staging: StagingArea
) -> DataFrame:
    """Regroup the members of oversized buckets without losing any near-duplicate pair.

    If frequent shingles make up a fraction of a document's weight that is below the threshold, any near-duplicate must
    share one of its rare shingles. Such a document is removed from the oversized buckets and compared only with those
    members that share a rare shingle with it.
    """
    is_hot_key = F.col("count") > config.crowd
    if entries.where(is_hot_key).isEmpty():
        return entries
    member_ids = staging.stage(
        entries.where(is_hot_key).select(F.col("id").alias("doc_id")).distinct()
    )
    member_texts = (
        split_by_ids(texts, member_ids)[0]
        .join(member_ids, "doc_id")
        .dropDuplicates(["doc_id"])
    )
    shingles = staging.stage(
        member_texts.mapInArrow(config.shingle, "id bigint, key bigint, share double")
    )
    frequent_shingles = staging.stage(shingles.groupBy("key").count().where(is_hot_key))
    rare_shingles = skew_aware_join(
        shingles, frequent_shingles, ["key"], "left_anti", spread_by=["id"]
    )

    # The epsilon prevents rounding errors from moving a document that is exactly at the threshold.
    moved_ids = (
        rare_shingles.groupBy("id")
        .agg(F.sum("share").alias("own"))
        .where(F.col("own") > 1 - config.threshold + 1e-6)
    )
    posting_lists = (
        rare_shingles.groupBy("key")
        .agg(F.sort_array(F.collect_list("id")).alias("ids"))
        .where(F.size("ids") > 1)
    )
    regrouped = (
        posting_lists.select("ids")
        .distinct()
        .select(F.xxhash64("ids").alias("group"), F.explode("ids").alias("id"))
    )
    return stacked(
        [
            entries.where(~is_hot_key),
            entries.where(is_hot_key).join(moved_ids, "id", "left_anti"),
            regrouped,
        ]
    )


def _verify_clusters(
    texts: DataFrame, clusters: DataFrame, config: NearDedupConfig, staging: StagingArea
) -> DataFrame:
    """Check exact similarities and return an edge from each linked representative to the minimum id in its class."""
    candidate_texts, _ = split_by_ids(texts, clusters)
    members = candidate_texts.join(clusters, "doc_id").withColumnsRenamed(
        {"doc_id": "id", "text": "payload"}
    )
    return connected_components(
        link_groups(members, config.are_near, staging, config.block_rows)
    )
