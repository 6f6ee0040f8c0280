"""Weighted word shingles, DartMinHash signatures, and exact weighted Jaccard similarity.

DartMinHash (Christiani, "DartMinHash: Fast Sketching for Weighted Sets", 2020) assigns each element a strip of the
weight-rank plane, populated with points ("darts") from a hash-seeded Poisson process. A dart hits a set if it falls
below its element's weight. Each dart is also hashed to a signature coordinate, which keeps the lowest-rank hit, so two
signatures match at a coordinate with probability equal to the weighted Jaccard similarity. Only low-rank darts are
generated, so the cost is O(n + k log k) for n elements and k coordinates, versus O(nk) for other schemes.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from custview.llm.arrays import (
    RaggedArray,
    sorted_span_hashes,
    slice_by_bytes,
    run_start_mask,
    splitmix64,
    ranges,
    chunk_slices,
    token_hashes,
)
from custview.llm.documents import WHITE_SPACE
from custview.session import register_pickle_by_value

_IS_WORD_BYTE = np.array(
    [chr(byte) not in WHITE_SPACE for byte in range(256)], np.uint8
)
# The dart count per area is Poisson(1), looked up by the top 16 bits of the area's hash.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)])
_DART_COUNT_LOOKUP = np.searchsorted(
    _POISSON_CDF, (np.arange(2**16) + 0.5) / 2**16
).astype(np.int8)
_MATRIX_COLUMNS = 4096

register_pickle_by_value(__name__)


class WeightedSets(NamedTuple):
    """A batch of weighted sets stored as parallel arrays, sorted by set index."""

    sets: np.ndarray
    elements: np.ndarray
    weights: np.ndarray
    count: int


def weighted_shingles(texts: pa.Array, shingle_size: int) -> WeightedSets:
    """Hash and weight the distinct lowercase word shingles of each text.

    A text with fewer than ``shingle_size`` words, including an empty text, produces one shingle. A shingle that occurs
    n times has weight 1 + ln n (sublinear term frequency), so repetition counts without dominating the text.
    """
    tokens = token_hashes(RaggedArray.of_texts(pc.utf8_lower(texts)), _IS_WORD_BYTE)
    counts = np.maximum(tokens.lengths - shingle_size + 1, 1)
    set_ids = np.repeat(np.arange(len(texts)), counts)
    starts = ranges(tokens.offsets[:-1], counts)
    hashes = sorted_span_hashes(
        tokens.values,
        starts,
        np.minimum(starts + shingle_size, tokens.offsets[1:][set_ids]),
    )
    for doc_hashes in np.split(hashes, np.cumsum(counts)[:-1]):
        doc_hashes.sort()
    run_starts = np.flatnonzero(run_start_mask(hashes) | run_start_mask(set_ids))
    return WeightedSets(
        set_ids[run_starts],
        hashes[run_starts],
        1 + np.log(np.diff(run_starts, append=len(hashes))),
        len(texts),
    )


def compute_signatures(weighted_sets: WeightedSets, num_hashes: int) -> np.ndarray:
    """Compute a signature of ``num_hashes`` dart hashes per set. Weights must be positive; empty sets get zeros."""
    total_weights = np.bincount(
        weighted_sets.sets, weighted_sets.weights, weighted_sets.count
    )
    min_ranks = np.full(weighted_sets.count * num_hashes, np.inf)
    signatures = np.zeros(weighted_sets.count * num_hashes, np.uint64)
    is_pending = total_weights > 0
    # This many darts fill every coordinate with 90% probability. Incomplete sets retry with double the rank limit.
    num_darts = num_hashes * (math.log(num_hashes) + 2.3)
    while is_pending.any():
        pending_idx = np.flatnonzero(is_pending[weighted_sets.sets])
        for chunk in chunk_slices(len(pending_idx)):
            set_ids, elements, weights = (
                array[pending_idx[chunk]] for array in weighted_sets[:3]
            )
            element_idx, ranks, hashes = _generate_darts(
                elements, weights, num_darts / total_weights[set_ids]
            )
            slots = set_ids[element_idx] * num_hashes + (
                (hashes >> 32) * num_hashes >> 32
            ).astype(np.intp)
            np.minimum.at(min_ranks, slots, ranks)
            min_rank_idx = np.flatnonzero(ranks == min_ranks[slots])
            signatures[slots[min_rank_idx]] = hashes[min_rank_idx]
        is_pending &= np.isinf(min_ranks).reshape(-1, num_hashes).any(axis=1)
        num_darts *= 2
    return signatures.reshape(-1, num_hashes)


def _generate_darts(
    elements: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray
) -> list[np.ndarray]:
    """Return the element index, rank and hash of each dart below its element's weight and rank limit.

    Region (v, r) starts at weight 2^v - 1 and rank 2^r - 1 and extends to the next region on each axis. It is divided
    into 2^r columns and 2^v rows of unit areas. Only areas that start below both limits are visited.
    """
    darts = []
    for v in range(int(np.ceil(np.log2(weights.max() + 1)))):
        for r in range(int(np.ceil(np.log2(rank_limits.max() + 1)))):
            width, height = 2.0 ** (v - r), 2.0 ** (r - v)
            active_idx = np.flatnonzero((weights > 2**v - 1) & (rank_limits > 2**r - 1))
            if not len(active_idx):
                continue
            scaled_weights = (weights[active_idx] - (2**v - 1)) / width
            num_columns = np.minimum(np.ceil(scaled_weights), 2**r).astype(np.intp)
            num_rows = np.minimum(
                np.ceil((rank_limits[active_idx] - (2**r - 1)) / height), 2**v
            ).astype(np.intp)
            element_by_area = np.repeat(
                np.arange(len(active_idx)), num_columns * num_rows
            )
            row, column = np.divmod(
                ranges(0, num_columns * num_rows), num_columns[element_by_area]
            )
            area_keys = (row << 40 | column << 12 | v << 6 | r).view(np.uint64)
            area_hashes = splitmix64(
                splitmix64(elements[active_idx])[element_by_area] + area_keys
            )

            dart_counts = _DART_COUNT_LOOKUP[(area_hashes >> 48).view(np.intp)].astype(
                np.intp
            )
            area_idx = np.repeat(np.arange(len(area_hashes)), dart_counts)
            hashes = splitmix64(
                area_hashes[area_idx] + ranges(0, dart_counts).view(np.uint64)
            )
            element_by_dart = element_by_area[area_idx]
            ranks = 2**r - 1 + (row[area_idx] + (hashes & 0xFFFFFFFF) / 2**32) * height
            is_below_weight = (
                column[area_idx] + (hashes >> 32) / 2**32
                < scaled_weights[element_by_dart]
            )
            hits = np.flatnonzero(
                is_below_weight & (ranks < rank_limits[active_idx][element_by_dart])
            )
            darts.append(
                (
                    active_idx[element_by_dart[hits]],
                    ranks[hits],
                    splitmix64(hashes[hits]),
                )
            )
    return [np.concatenate(arrays) for arrays in zip(*darts)]


def estimate_pairwise_jaccard(signatures: np.ndarray) -> np.ndarray:
    """Estimate pairwise Jaccard similarity as the fraction of matching signature coordinates."""
    counts = np.zeros(
        (len(signatures), len(signatures)), np.min_scalar_type(signatures.shape[1])
    )
    coordinates = np.ascontiguousarray(signatures.T)
    chunk_size = max(1, 2**20 // counts.size)
    for start in range(0, len(coordinates), chunk_size):
        chunk = coordinates[start : start + chunk_size]
        counts += (
            (chunk[:, :, None] == chunk[:, None, :])
            .view(np.uint8)
            .sum(axis=0, dtype=counts.dtype)
        )
    return counts / signatures.shape[1]


def compute_pairwise_jaccard(texts: pa.Array, shingle_size: int) -> np.ndarray:
    """Compute the exact weighted Jaccard similarity of every pair of texts in a block.

    Each element is split into layers at its distinct weights. Two sets share only the layers below both of their
    weights, so the weighted intersections (sums of minimum weights) are a matrix product over the shared layers.
    """
    chunks = [
        (rows.start, weighted_shingles(texts[rows], shingle_size))
        for rows in slice_by_bytes(texts)
    ]
    set_ids = np.concatenate([chunk.sets + offset for offset, chunk in chunks])
    elements = np.concatenate([chunk.elements for _, chunk in chunks])
    weights = np.concatenate([chunk.weights for _, chunk in chunks])
    total_weights = np.bincount(set_ids, weights)
    intersections = np.zeros((len(texts), len(texts)))
    order = np.argsort(elements)
    while len(order):
        is_run_start = run_start_mask(elements[order])
        is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
        order = order[is_shared]
        is_run_start = is_run_start[is_shared]
        run_starts = np.flatnonzero(is_run_start)
        layer = np.cumsum(is_run_start) - 1
        layer_weights = np.minimum.reduceat(weights[order], run_starts)
        for start in range(0, len(run_starts), _MATRIX_COLUMNS):
            cells = slice(*np.searchsorted(layer, [start, start + _MATRIX_COLUMNS]))
            sqrt_weights = np.zeros(
                (len(texts), min(_MATRIX_COLUMNS, len(run_starts) - start))
            )
            sqrt_weights[set_ids[order[cells]], layer[cells] - start] = np.sqrt(
                layer_weights[layer[cells]]
            )
            intersections += sqrt_weights @ sqrt_weights.T
        weights[order] -= layer_weights[layer]
        order = order[weights[order] > 0]
    np.fill_diagonal(intersections, total_weights)
    return np.round(
        intersections / (total_weights[:, None] + total_weights - intersections), 9
    )
