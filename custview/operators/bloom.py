"""Bloom filters built from DataFrame functions, used to avoid shuffling most rows in a semi or anti join.

A filter is a table of 4 KiB bitmaps (blocks). Each key hashes to one block and ``NUM_HASHES`` cells (bits) within it,
so a membership test takes a single broadcast join. Block counts are powers of two, so a filter can be folded to any
smaller size. Filter size is capped at ``max_bytes`` to bound the broadcast. A saturated filter has more false
positives, which increases the shuffle but never changes the result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custview.frames import unique_column_name
from custview.operators.skew import SALT_BUCKETS_PER_TASK
from custview.sizing import MIB, fits_broadcast, shuffle_partitions
from custview.workspace import StagingArea, stage

NUM_HASHES = 3
MAX_FILTER_BYTES = 128 * MIB

_BLOCK_CELLS = 32_768
# A fill ratio of 1/8 gives a false positive rate of about 0.2%.
_CELLS_PER_SET_CELL = 8


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set of keys that allows false positives but no false negatives."""

    bitmaps: DataFrame
    blocks: int

    @classmethod
    def of_keys(
        cls, df: DataFrame, key: Column, max_bytes: int = MAX_FILTER_BYTES
    ) -> BloomFilter:
        """Build a filter from the keys in ``df``. Scans ``df`` twice."""
        num_blocks = blocks_for_set_cells(df.count() * NUM_HASHES, max_bytes)
        return cls.of_cells(hash_to_cells(df, key, num_blocks).distinct(), num_blocks)

    @classmethod
    def of_cells(cls, cells: DataFrame, num_blocks: int) -> BloomFilter:
        """Build a filter with the given distinct cells set. Cells from a larger filter are folded to ``num_blocks``."""
        # Repartition to a few tasks per block first; otherwise every task would shuffle a copy of the whole filter.
        salt_buckets = math.ceil(
            SALT_BUCKETS_PER_TASK * shuffle_partitions(cells.sparkSession) / num_blocks
        )
        folded = cells.withColumn("block", F.col("block") % num_blocks).repartition(
            "block", F.col("cell") % salt_buckets
        )
        return cls(
            stage(
                folded.groupBy("block").agg(
                    F.bitmap_construct_agg("cell").alias("bitmap")
                )
            ),
            num_blocks,
        )

    def split(self, df: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches, without a shuffle."""
        block_col = unique_column_name(df, "block")
        bitmap_col = unique_column_name(df, "bitmap")
        bitmaps = F.broadcast(self.bitmaps.toDF(block_col, bitmap_col))
        probed = df.join(
            bitmaps, _block_index(key, self.blocks) == F.col(block_col), "left"
        )
        might_contain = F.coalesce(
            reduce(
                and_,
                [_is_bit_set(F.col(bitmap_col), cell) for cell in _cell_indices(key)],
            ),
            F.lit(False),
        )
        return probed.where(might_contain).drop(block_col, bitmap_col), probed.where(
            ~might_contain
        ).drop(block_col, bitmap_col)


def bloom_prefilter(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows with a match in ``keys``, plus possible false positives, without shuffling ``df``.

    ``keys`` should be cheap to scan, and the join keys must have the same types on both sides.
    """
    keys, key = keys.select(*on), F.struct(*on)
    if fits_broadcast(keys):
        return _filter_by_join(df, F.broadcast(keys), "left_semi")
    return BloomFilter.of_keys(keys, key).split(df, key)[0]


def bloom_filter_join(
    df: DataFrame, keys: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Perform an exact ``left_semi`` or ``left_anti`` join on rows that are too wide to shuffle.

    If ``keys`` is too large to broadcast, only the key columns are joined first. One filter is then built for the keys
    to keep and one for the keys to drop, and only the few rows that match both go through the full-width join.
    """
    keys, key = keys.select(*on), F.struct(*on)
    if fits_broadcast(keys):
        return _filter_by_join(df, F.broadcast(keys), how)
    match_col = unique_column_name(keys, "is_listed")
    should_keep = F.col(match_col).isNotNull() == (how == "left_semi")
    with StagingArea(df.sparkSession) as staging:
        flagged_keys = (
            df.select(*on)
            .distinct()
            .join(keys.distinct().withColumn(match_col, F.lit(True)), list(on), "left")
        )
        flagged_keys = staging.stage(flagged_keys)
        keep_filter, drop_filter = (
            BloomFilter.of_keys(flagged_keys.where(condition), key)
            for condition in (should_keep, ~should_keep)
        )
    ambiguous_df, confirmed_df = drop_filter.split(keep_filter.split(df, key)[0], key)
    return confirmed_df.union(_filter_by_join(ambiguous_df, keys.distinct(), how))


def hash_to_cells(df: DataFrame, key: Column, num_blocks: int) -> DataFrame:
    """Return the ``block`` and ``cell`` indices for each hash of each row's key."""
    return df.select(
        _block_index(key, num_blocks).alias("block"),
        F.explode(F.array(*_cell_indices(key))).alias("cell"),
    )


def blocks_for_total_cells(num_cells: int) -> int:
    """Return the smallest power-of-two block count that holds ``num_cells`` cells."""
    return 2 ** math.ceil(math.log2(max(1.0, num_cells / _BLOCK_CELLS)))


def blocks_for_set_cells(num_set_cells: int, max_bytes: int) -> int:
    """Return the block count for ``num_set_cells`` at the target fill ratio, capped by ``max_bytes``."""
    max_blocks = 2 ** math.floor(math.log2(max(1.0, 8 * max_bytes / _BLOCK_CELLS)))
    return min(max_blocks, blocks_for_total_cells(num_set_cells * _CELLS_PER_SET_CELL))


def _filter_by_join(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Semi or anti join on a condition rather than on column names, to preserve column order."""
    key_aliases = {
        name: unique_column_name(df, f"{name}_partner") for name in keys.columns
    }
    join_conditions = [
        F.col(name) == F.col(alias) for name, alias in key_aliases.items()
    ]
    return df.join(keys.toDF(*key_aliases.values()), join_conditions, how)


def _block_index(key: Column, num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(num_blocks))


def _cell_indices(key: Column) -> list[Column]:
    return [
        F.pmod(F.xxhash64(key, F.lit(hash_index)), F.lit(_BLOCK_CELLS))
        for hash_index in range(NUM_HASHES)
    ]


def _is_bit_set(bitmap: Column, cell: Column) -> Column:
    byte = F.substring(bitmap, (F.shiftright(cell, 3) + 1).cast("int"), 1)
    return (
        F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (cell % 8).cast("int")) == 1
    )
