"""Document fingerprinting based on locally consistent parsing.

A text's bytes are recursively grouped into longer phrases until a single root remains. At each level, runs of the same
symbol are collapsed, deterministic coin tossing (Cole and Vishkin, 1986) reduces the alphabet to six colours, and a new
phrase starts at each local maximum. Boundaries depend only on a few neighbours, so equal substrings are parsed the same
way regardless of position, except near their ends (Mehlhorn, Sundar and Uhrig, 1997). Each phrase is identified by a
hash of its children, so ids are consistent across tasks without a shared dictionary.

A fingerprint is the root hash followed by a one-permutation MinHash sketch of the phrase hashes, hex-encoded. Equal
texts have equal fingerprints, collisions are extremely unlikely, and ``estimate_similarity`` estimates text overlap.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custview.llm.arrays import (
    RaggedArray,
    slice_by_bytes,
    run_start_mask,
    splitmix64,
    chunk_slices,
)
from custview.llm.documents import evaluate_once, text_or_empty
from custview.session import register_pickle_by_value

SKETCH_SLOTS = 128
# Shorter phrases are syllables and words common to unrelated texts. Capped at 1/8 of the text length for short texts.
MIN_PHRASE_BYTES = 12

_ROOT_BYTES = 8
_EMPTY_SLOT = np.iinfo(np.uint64).max
# With six colours, at most ten symbols lie between two local maxima; text boundaries can add a few more.
_POSITION_MULTIPLIERS = splitmix64(np.arange(32, dtype=np.uint64)) | 1

register_pickle_by_value(__name__)


class Phrases(NamedTuple):
    """One parse tree level for a batch of texts, in text order. ``names`` holds the phrase hashes."""

    rows: np.ndarray
    names: np.ndarray
    sizes: np.ndarray


def parse(texts: RaggedArray) -> Iterator[Phrases]:
    """Yield parse tree levels bottom-up. Texts already reduced to their root are excluded from later levels."""
    rows = np.repeat(np.arange(len(texts.lengths), dtype=np.int32), texts.lengths)
    level = Phrases(rows, texts.values, np.broadcast_to(np.int32(1), len(rows)))
    while len(level.names):
        level = _parse_next_level(level)
        yield level
        is_row_start = run_start_mask(level.rows)
        is_root = is_row_start & np.append(is_row_start[1:], True)
        if is_root.any():
            level = Phrases(*(array[~is_root] for array in level))


def fingerprint(text: Column) -> Column:
    """Fingerprint the full text, treating null as empty. Parsing uses about 30x the text's size in memory."""
    return fingerprint_array(text)[0]


def fingerprint_array(*texts: Column) -> Column:
    """Return an array with one ``fingerprint`` per text column. Duplicate texts in a batch slice are parsed once."""

    @F.arrow_udf("array<binary>")
    def sketch(rows: pa.Array) -> pa.Array:
        flat_texts = rows.flatten().fill_null("")
        chunks = [pa.array([], pa.binary())]
        for text_slice in slice_by_bytes(flat_texts):
            dict_array = flat_texts[text_slice].dictionary_encode()
            chunks.append(
                _compute_fingerprints(RaggedArray.of_texts(dict_array.dictionary)).take(
                    dict_array.indices
                )
            )
        return RaggedArray.of_lengths(
            pa.concat_arrays(chunks), rows.value_lengths().to_numpy()
        ).to_lists()

    return F.transform(sketch(F.array(*texts)), lambda data: F.lower(F.hex(data)))


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two texts' phrase sets from their fingerprints.

    Returns 1 for equal texts (including empty ones), about 0 for unrelated ones, and null if either input is null.
    """

    def extract_slots(fingerprint_col: Column) -> Column:
        positions = F.sequence(
            F.lit(_ROOT_BYTES + 1), F.lit(_ROOT_BYTES + 2 * SKETCH_SLOTS), F.lit(2)
        )
        return evaluate_once(
            F.unhex(fingerprint_col),
            lambda data: F.transform(positions, lambda pos: F.substring(data, pos, 2)),
        )

    def compare_slots(left_slot: Column, right_slot: Column) -> Column:
        return F.when(left_slot != right_slot, 0).when(left_slot != F.lit(bytes(2)), 1)

    def mean(matches: Column) -> Column:
        return F.aggregate(matches, F.lit(0), lambda acc, x: acc + x) / F.greatest(
            F.size(matches), F.lit(1)
        )

    estimate = evaluate_once(
        F.array_compact(
            F.zip_with(extract_slots(left), extract_slots(right), compare_slots)
        ),
        mean,
    )
    return F.when(left == right, 1.0).otherwise(estimate)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` per row, including duplicate and null ids. Other columns are ignored."""
    return docs.select("doc_id", fingerprint(text_or_empty()).alias("fingerprint"))


def _parse_next_level(level: Phrases) -> Phrases:
    is_row_start = run_start_mask(level.rows)
    is_run_start = run_start_mask(level.names) | is_row_start
    is_phrase_start = np.zeros_like(is_run_start)
    is_phrase_start[is_run_start] = _find_landmarks(
        level.names[is_run_start], is_row_start[is_run_start]
    )
    bounds = np.flatnonzero(np.append(is_phrase_start, True))
    spans = [
        slice(bounds[chunk.start], bounds[chunk.stop])
        for chunk in chunk_slices(len(bounds) - 1)
    ]
    hashed_chunks = [
        _hash_phrases(
            Phrases(*(array[span] for array in level)),
            is_run_start[span],
            is_phrase_start[span],
        )
        for span in spans
    ]
    return Phrases(*map(np.concatenate, zip(*hashed_chunks)))


def _hash_phrases(
    level: Phrases, is_run_start: np.ndarray, is_phrase_start: np.ndarray
) -> Phrases:
    """Group symbols into phrases and hash each phrase from the symbols, lengths and positions of its runs."""
    run_starts = np.flatnonzero(is_run_start)
    starts = np.flatnonzero(is_phrase_start[run_starts])
    positions = np.arange(len(run_starts)) - np.repeat(
        starts, np.diff(starts, append=len(run_starts))
    )
    terms = (np.diff(run_starts, append=len(level.names)) << 8).view(np.uint64)
    terms += level.names[run_starts]
    terms *= _POSITION_MULTIPLIERS.take(positions, mode="wrap")
    offsets = run_starts[starts]
    return Phrases(
        level.rows[offsets],
        splitmix64(_segment_sums(terms, starts)),
        _segment_sums(level.sizes, offsets),
    )


def _segment_sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum the values from each start index to the next. Much faster than ``reduceat`` for short segments."""
    prefix_sums = np.cumsum(values, dtype=values.dtype)[
        np.append(starts[1:], len(values)) - 1
    ]
    return np.diff(prefix_sums, prepend=values.dtype.type(0))


def _find_landmarks(symbols: np.ndarray, is_row_start: np.ndarray) -> np.ndarray:
    """Return a mask of phrase starts. Adjacent symbols must differ. A text's first phrase has at least two symbols."""
    row_starts = np.flatnonzero(is_row_start)
    colours = symbols
    # Four rounds of deterministic coin tossing reduce 64-bit symbols to 128, 14, 8 and finally 6 colours.
    for _ in range(4):
        colours = _reduce_alphabet(colours, row_starts)
    is_landmark = is_row_start.copy()
    is_interior = ~(is_row_start[:-2] | is_row_start[2:])
    is_landmark[1:-1] |= (
        is_interior & (colours[1:-1] > colours[:-2]) & (colours[1:-1] > colours[2:])
    )
    return is_landmark


def _reduce_alphabet(colours: np.ndarray, row_starts: np.ndarray) -> np.ndarray:
    """Recolour each symbol as ``2 * index + value`` of the lowest bit that differs from its left neighbour."""
    diff_bits = colours ^ np.roll(colours, 1)
    diff_bits[row_starts] = 1
    lowest_bit = diff_bits & -diff_bits
    return 2 * np.bitwise_count(lowest_bit - 1) + ((colours & lowest_bit) != 0)


def _compute_fingerprints(texts: RaggedArray) -> pa.Array:
    lengths = texts.lengths
    min_sizes = np.minimum(MIN_PHRASE_BYTES, lengths // 8)
    root_hashes = np.zeros(len(lengths), np.uint64)
    minima = np.full(len(lengths) * SKETCH_SLOTS, _EMPTY_SLOT, np.uint64)
    for level in parse(texts):
        eligible_idx = np.flatnonzero(level.sizes >= min_sizes[level.rows])
        rows, hashes, sizes = (array[eligible_idx] for array in level)
        np.minimum.at(
            minima,
            rows * SKETCH_SLOTS + (hashes % SKETCH_SLOTS).astype(np.intp),
            hashes,
        )
        is_root = sizes == lengths[rows]
        root_hashes[rows[is_root]] = hashes[is_root]
    slots = (
        np.where(minima == _EMPTY_SLOT, 0, (minima >> 8) % 0xFFFF + 1)
        .astype(">u2")
        .reshape(len(lengths), -1)
    )
    packed_bytes = np.hstack(
        [root_hashes.astype(">u8")[:, None].view(np.uint8), slots.view(np.uint8)]
    )
    return RaggedArray(
        packed_bytes.ravel(), np.arange(len(lengths) + 1) * packed_bytes.shape[1]
    ).to_binary()
