"""Find connected components within each group under a similarity function, without materializing all pairs.

Each group is split into *blocks* of bounded size. A task compares all members of a block and returns a spanning forest
with at most one edge per member. A few *pivots* are replicated to every block of a large group to connect the blocks:
in a group of near-duplicates, almost all members land in the largest component (the *core*) in linear time. The
*outliers* outside the core are then compared against every block, so no connection is missed. Only that step is
quadratic, in the number of outliers per group, and it is distributed across as many tasks as needed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custview.llm.arrays import run_start_mask
from custview.operators.skew import replicate_across_salts, with_salt, skew_aware_join
from custview.session import register_pickle_by_value
from custview.sizing import MIB
from custview.workspace import StagingArea

# Maps the payloads of a block to a symmetric boolean adjacency matrix.
SimilarityFunction = Callable[[pa.Array], np.ndarray]

BLOCK_ROWS = 256
BLOCK_BYTES = 4 * MIB
PIVOTS = 8

_TILE_KEY = ["group", "block", "stray_block"]

register_pickle_by_value(__name__)


def link_groups(
    members: DataFrame,
    similarity_fn: SimilarityFunction,
    staging: StagingArea,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return edges from ``child`` to a smaller ``parent`` that form the same components as all similar in-group pairs.

    ``members`` must have a ``group``, an ``id`` unique within the group, and a ``payload`` for ``similarity_fn``.
    """
    members = staging.stage(
        members.select(
            "group", "id", "payload", F.octet_length("payload").alias("bytes")
        )
    )
    large_groups = staging.stage(
        _count_required_blocks(members, block_rows, "blocks").where(F.col("blocks") > 1)
    )
    if large_groups.isEmpty():
        return _as_edges(
            _find_tile_roots(members.withColumn("block", F.lit(0)), similarity_fn)
        )

    assigned = skew_aware_join(
        members, large_groups, ["group"], "left", spread_by=["id"]
    )
    assigned = with_salt(
        assigned, F.coalesce("blocks", F.lit(1)), "block", by=["group", "id"]
    )
    large_group_members = staging.stage(assigned.where(F.col("blocks") > 1))
    # When members extend shared content, the shortest is the most similar to all, so pick half the pivots by length.
    pivot_bucket = F.pmod(F.xxhash64("id"), F.lit(PIVOTS))
    sort_key = F.struct(F.col("bytes") * (pivot_bucket % 2), "id")
    pivots = large_group_members.groupBy("group", "blocks", pivot_bucket).agg(
        *[F.min_by(name, sort_key).alias(name) for name in ("id", "payload")],
        F.lit(True).alias("is_pivot"),
    )
    replicated_pivots = replicate_across_salts(
        pivots.select("group", "blocks", "id", "payload", "is_pivot"),
        F.col("blocks"),
        "block",
    )
    roots = staging.stage(
        _find_tile_roots(
            assigned.unionByName(replicated_pivots, allowMissingColumns=True),
            similarity_fn,
        )
    )

    core_roots = (
        roots.groupBy("group", "root")
        .count()
        .groupBy("group")
        .agg(F.max(F.struct("count", "root")).alias("core"))
    )
    core_roots = staging.stage(
        core_roots.join(large_groups, "group", "left_semi").select("group", "core.root")
    )
    core_members = skew_aware_join(roots, core_roots, ["group", "root"], "left_semi")
    outliers = staging.stage(
        large_group_members.join(core_members, ["group", "id"], "left_anti")
    )
    if outliers.isEmpty():
        return _as_edges(roots)

    block_counts = staging.stage(
        _count_required_blocks(outliers, block_rows, "stray_blocks")
    )
    replicated_members = replicate_across_salts(
        skew_aware_join(large_group_members, block_counts, ["group"], spread_by=["id"]),
        F.col("stray_blocks"),
        "stray_block",
    )
    salted_outliers = skew_aware_join(
        outliers, block_counts, ["group"], spread_by=["id"]
    ).drop("block")
    salted_outliers = with_salt(
        salted_outliers, F.col("stray_blocks"), "stray_block", by=["id"]
    )
    tiles = replicated_members.unionByName(
        replicate_across_salts(salted_outliers, F.col("blocks"), "block")
    )
    return _as_edges(roots.unionByName(_find_tile_roots(tiles, similarity_fn)))


def _count_required_blocks(
    members: DataFrame, block_rows: int, output_col: str
) -> DataFrame:
    fractional_blocks = F.greatest(
        F.count("*") / block_rows,
        F.sum(F.least("bytes", F.lit(BLOCK_BYTES))) / BLOCK_BYTES,
    )
    return members.groupBy("group").agg(
        F.ceil(fractional_blocks).cast("int").alias(output_col)
    )


def _as_edges(roots: DataFrame) -> DataFrame:
    edges = roots.where(F.col("id") != F.col("root"))
    return edges.select(
        F.greatest("id", "root").alias("child"), F.least("id", "root").alias("parent")
    ).distinct()


def _find_tile_roots(df: DataFrame, similarity_fn: SimilarityFunction) -> DataFrame:
    """Map each connected member to its component root within the tile: a pivot if present, else the smallest id."""

    def col_or_default(name: str, default: object) -> Column:
        return (
            F.coalesce(name, F.lit(default)) if name in df.columns else F.lit(default)
        ).alias(name)

    def emit_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for group, ids, payloads in _iter_tiles(batches):
            root_indices = _find_component_roots(similarity_fn(payloads))
            is_connected = np.bincount(root_indices)[root_indices] > 1
            buffer.append(
                np.stack([np.full(len(ids), group), ids, ids[root_indices]])[
                    :, is_connected
                ]
            )
            if len(buffer) == 1024:
                yield pa.record_batch(
                    list(np.concatenate(buffer, axis=1)), ["group", "id", "root"]
                )
                buffer.clear()
        if buffer:
            yield pa.record_batch(
                list(np.concatenate(buffer, axis=1)), ["group", "id", "root"]
            )

    return (
        df.select(
            "group",
            "block",
            col_or_default("stray_block", 0),
            col_or_default("is_pivot", False),
            "id",
            "payload",
        )
        .repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, F.desc("is_pivot"), "id")
        .mapInArrow(emit_roots, "group bigint, id bigint, root bigint")
    )


def _iter_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, pa.Array]]:
    """Yield each tile's group, ids and payloads from sorted rows. Most tiles are too small to justify a batch each."""

    def iter_slices() -> Iterator[tuple[list[int], np.ndarray, pa.Array]]:
        for batch in batches:
            keys = np.stack([batch[name].to_numpy() for name in _TILE_KEY])
            ids = batch["id"].to_numpy()
            payloads = batch["payload"]
            tile_starts = np.flatnonzero(
                np.any([run_start_mask(key) for key in keys], axis=0)
            ).tolist()
            for start, end in pairwise([*tile_starts, len(batch)]):
                yield keys[:, start].tolist(), ids[start:end], payloads[start:end]

    for key, tile_slices in groupby(iter_slices(), itemgetter(0)):
        _, ids, payloads = zip(*tile_slices)
        yield key[0], np.concatenate(ids), pa.concat_arrays(payloads)


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest node index in each node's connected component."""
    labels = np.arange(len(adjacency))
    while True:
        min_labels = np.minimum(
            labels, np.where(adjacency, labels, len(labels)).min(axis=1)
        )
        if (min_labels == labels).all():
            return labels
        labels = min_labels[min_labels]
