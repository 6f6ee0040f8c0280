"""NumPy and Arrow helpers for the work that tasks do on their batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from custview.session import register_pickle_by_value

# Working arrays are some fifty times the size of their text; at this size they mostly stay in the CPU's cache.
SLICE_BYTES = 128 * 2**10
# A single text may be far longer than a slice, so the steps with the largest arrays take this many values at a time.
STRETCH = 2**18

# Every row counts as this many bytes more, which bounds the number of empty texts in a slice.
_ROW_OVERHEAD_BYTES = 256
_HASH_BASE = 0x9E3779B97F4A7C15

register_pickle_by_value(__name__)


class RaggedArray(NamedTuple):
    """Rows of different lengths in one array: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        """Cut ``values`` into consecutive rows."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_texts(cls, texts: pa.Array) -> RaggedArray:
        """The bytes of a string or binary column; a null gives an empty row."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def row_numbers(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def opens_row(self) -> np.ndarray:
        """Whether each value is the first of its row."""
        opens = np.zeros(len(self.values) + 1, bool)
        opens[self.offsets] = True
        return opens[:-1]

    def take(self, rows: np.ndarray) -> RaggedArray:
        """The given rows, in that order."""
        starts = self.offsets[rows]
        lengths = self.offsets[rows + 1] - starts
        return RaggedArray.of_lengths(self.values[ranges(starts, lengths)], lengths)

    def to_binary(self) -> pa.Array:
        """Rows of bytes as a binary column."""
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.offsets) - 1, buffers)

    def to_lists(self) -> pa.Array:
        """The rows as an array column."""
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its length says, in one array."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(
        ends[-1] if len(ends) else 0
    )


def chunk_slices(count: int) -> list[slice]:
    """Cut so many values into runs of at most ``STRETCH``."""
    return [
        slice(first, min(first + STRETCH, count)) for first in range(0, count, STRETCH)
    ]


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it; the first does."""
    differs = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=differs[1:])
    return differs


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one, by a step of the SplitMix64 generator."""
    values = values + np.uint64(_HASH_BASE)
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def span_hashes(
    values: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice
) -> np.ndarray:
    """A 64-bit hash of each ``values[start:end]`` that doesn't depend on where the span lies."""
    powers = np.cumprod(np.full(len(values) + 1, _HASH_BASE, np.uint64))
    terms = powers.copy()
    terms[1:] *= values + np.uint64(1)
    totals = np.cumsum(terms, out=terms)
    # A span's sum carries the power of its start. Raise all to the highest power, then divide that out.
    undo = np.uint64(pow(_HASH_BASE, -len(values), 2**64))
    return splitmix64((totals[ends] - totals[starts]) * powers[::-1][starts] * undo)


def sorted_span_hashes(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """The ``span_hashes`` of spans whose starts and ends never decrease, with working arrays for a stretch of them."""
    hashes = np.empty(len(starts), np.uint64)
    for part in chunk_slices(len(starts)):
        origin, end = starts[part][0], ends[part][-1]
        hashes[part] = span_hashes(
            values[origin:end], starts[part] - origin, ends[part] - origin
        )
    return hashes


def token_hashes(texts: RaggedArray, byte_classes: np.ndarray) -> RaggedArray:
    """Per text, a hash of each maximal run of bytes of one class. Class 0 only separates tokens."""
    classes = np.frombuffer(
        texts.values.tobytes().translate(byte_classes.tobytes()), np.uint8
    )
    is_edge = np.append(run_start_mask(classes) | texts.opens_row(), True)
    in_token = classes > 0
    starts = np.flatnonzero(is_edge[:-1] & in_token)
    ends = np.flatnonzero(is_edge[1:] & in_token) + 1
    return RaggedArray(
        sorted_span_hashes(texts.values, starts, ends),
        np.searchsorted(starts, texts.offsets),
    )


def slice_by_bytes(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut a column of texts or arrays into runs of about ``max_bytes``; a row is never cut."""
    measure = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    sizes = (
        measure(column).fill_null(0).to_numpy().astype(np.int64) + _ROW_OVERHEAD_BYTES
    )
    firsts = np.flatnonzero(run_start_mask(np.cumsum(sizes) // max_bytes)).tolist()
    return (slice(first, last) for first, last in pairwise([*firsts, len(column)]))


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows, in batches that hold about ``max_bytes`` in ``column``."""
    for batch in batches:
        for rows in slice_by_bytes(batch[column], max_bytes):
            yield batch[rows]
