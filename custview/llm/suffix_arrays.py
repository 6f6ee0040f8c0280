"""Suffix arrays for finding repeated substrings within and across shards of passages."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from custview.llm.arrays import RaggedArray, run_start_mask
from custview.session import register_pickle_by_value

# Two ranks and a position must fit into a single packed sort key.
MAX_SHARD_BYTES = 2**21 - 1

_SYMBOL_BITS = 9

register_pickle_by_value(__name__)


class Shard:
    """Concatenated passages, each followed by a terminator, with a mask of the windows known to be repeated.

    A *window* is a substring of ``window`` bytes within one passage, identified by its start position.
    """

    def __init__(self, passages: RaggedArray, window: int):
        self.window = window
        self.offsets = passages.offsets + np.arange(len(passages.offsets))
        suffix_lengths = np.repeat(
            self.offsets[1:] - 1, passages.lengths + 1
        ) - np.arange(self.offsets[-1])
        self.data = np.zeros(len(suffix_lengths), np.uint8)
        self.data[suffix_lengths > 0] = passages.values
        suffix_array = build_suffix_array(self.data, suffix_lengths)
        self.sorted_windows = suffix_array[suffix_lengths[suffix_array] >= window]

        # Equal windows are adjacent in the suffix array.
        match_ranks = np.flatnonzero(
            build_lcp_array(self.data, suffix_lengths, suffix_array) >= window
        )
        self.is_repeated = np.zeros(len(suffix_lengths), bool)
        self.is_repeated[suffix_array[match_ranks]] = self.is_repeated[
            suffix_array[match_ranks - 1]
        ] = True

    def merge(self, passages: slice, other: Shard, other_passages: slice) -> None:
        """Binary search for windows common to the given passages and mark them as repeated in both shards."""
        starts, windows = self._windows(passages)
        other_starts, other_windows = other._windows(other_passages)
        indices = np.minimum(
            np.searchsorted(other_windows, windows), len(other_windows) - 1
        )
        is_match = other_windows[indices] == windows
        self.is_repeated[starts[is_match]] = other.is_repeated[
            other_starts[indices[is_match]]
        ] = True

    def repeated_spans(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the passage index and passage-relative start and end byte offsets of each run of repeated windows."""
        edges = np.flatnonzero(np.diff(self.is_repeated, prepend=False))
        first_starts = edges[::2]
        last_starts = edges[1::2] - 1
        passages = np.searchsorted(self.offsets, first_starts, side="right") - 1
        return (
            passages,
            first_starts - self.offsets[passages],
            last_starts + self.window - self.offsets[passages],
        )

    def _windows(self, passages: slice) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and bytes of the windows in the given passages, in suffix array order."""
        starts = self.sorted_windows
        starts = starts[
            (starts >= self.offsets[passages.start])
            & (starts < self.offsets[passages.stop])
        ]
        return (
            starts,
            sliding_window_view(self.data, self.window)[starts].view(f"S{self.window}")[
                :, 0
            ],
        )


def build_suffix_array(data: np.ndarray, suffix_lengths: np.ndarray) -> np.ndarray:
    """Build a suffix array using Larsson-Sadakane prefix doubling ("Faster Suffix Sorting", 2007).

    ``suffix_lengths`` holds the number of bytes from each position to its terminator. Terminators sort before all
    bytes, with ties broken by position. Suffixes with the same first ``depth`` bytes form a group, ranked by its index
    in the array. Each pass sorts the tied groups by the rank of the suffix ``depth`` bytes ahead, which doubles the
    depth. Fully sorted groups are skipped in later passes.
    """
    if len(data) > MAX_SHARD_BYTES:
        raise ValueError(f"a shard can't have more than {MAX_SHARD_BYTES} bytes")
    bits = len(data).bit_length()
    depth = (63 - bits) // _SYMBOL_BITS
    symbols = np.append(data, np.zeros(depth, np.uint8)).astype(np.int16) + 1
    keys = np.zeros(len(data), np.int64)
    for step in range(depth):
        keys <<= _SYMBOL_BITS
        keys |= symbols[step : step + len(data)] * (suffix_lengths > step)

    slots = np.arange(len(data))
    keys = np.sort(keys << bits | slots)
    suffixes = keys & (2**bits - 1)
    is_group_start = run_start_mask(keys >> bits) | (suffix_lengths[suffixes] < depth)
    ranks = np.empty(len(data), np.int32)
    while len(slots):
        group_ranks = np.maximum.accumulate(slots * is_group_start)
        ranks[suffixes] = group_ranks
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        slots = slots[tied]
        suffixes = suffixes[tied]
        keys = group_ranks[tied]
        for key_part in (ranks[depth:][suffixes], suffixes):
            keys <<= bits
            keys |= key_part
        # The keys are already ordered by group, which speeds up the stable sort.
        keys.sort(kind="stable")
        suffixes = keys & (2**bits - 1)
        is_group_start = run_start_mask(keys >> bits)
        depth = 2 * depth
    suffix_array = np.empty(len(data), np.intp)
    suffix_array[ranks] = np.arange(len(data))
    return suffix_array


def build_lcp_array(
    data: np.ndarray, suffix_lengths: np.ndarray, suffix_array: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each sorted suffix and its predecessor (Kasai et al., 2001).

    In text order, the LCP decreases by at most one from one suffix to the next. Where the predecessor also advances by
    one position, it decreases by exactly one. The LCP is therefore carried forward along such runs, and only the first
    suffix of each run is compared. The comparisons are vectorized and read eight bytes at a time.
    """
    positions = np.arange(len(data))
    predecessor = np.empty(len(data), np.intp)
    predecessor[suffix_array] = np.roll(suffix_array, 1)
    prev_pred = predecessor[:-1]
    is_reducible = (
        (predecessor[1:] == prev_pred + 1)
        & (data[:-1] == data[prev_pred])
        & (suffix_lengths[:-1] > 0)
        & (suffix_lengths[prev_pred] > 0)
    )

    starts = np.flatnonzero(~np.append(False, is_reducible))
    pred_starts = predecessor[starts]
    max_lcp = np.minimum(suffix_lengths[starts], suffix_lengths[pred_starts])
    words = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )
    lcp = np.zeros(len(starts), np.intp)
    pending = np.flatnonzero(max_lcp)
    while len(pending):
        diff_bits = (
            words[starts[pending] + lcp[pending]]
            ^ words[pred_starts[pending] + lcp[pending]]
        )
        lcp[pending] += np.bitwise_count((diff_bits & -diff_bits) - 1) // 8
        pending = pending[(diff_bits == 0) & (lcp[pending] < max_lcp[pending])]

    match_ends = np.zeros(len(data), np.intp)
    match_ends[starts] = starts + np.minimum(lcp, max_lcp)
    return (np.maximum.accumulate(match_ends) - positions)[suffix_array]
