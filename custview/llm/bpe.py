"""Byte-level BPE encoding and decoding, vectorized with NumPy.

Each task pre-tokenizes its texts into pieces and encodes each distinct piece once per batch. Pieces are bucketed by
length into padded matrices. Each pass merges the leftmost lowest-rank pair in every row, compacts the row, and looks
up the two new pairs in a hash table; rows with no remaining merges are removed from the matrix. Token ids match those
produced by tiktoken for the same ranks. No shuffle is required.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    StructField,
    StructType,
)

from custview.llm.arrays import RaggedArray, splitmix64, split_batches
from custview.llm.documents import text_or_empty
from custview.session import register_pickle_by_value
from custview.sizing import MIB

# Pre-tokenization pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Matrix merging takes one pass per merge, so its cost is quadratic in the width. Longer pieces use a heap instead.
MAX_MATRIX_WIDTH = 1024

_NO_MERGE = np.iinfo(np.int32).max
_PADDING = -1
_BATCH_BYTES = MIB

register_pickle_by_value(__name__)


class MergeTable:
    """An open-addressing hash table mapping a pair of token ids to the merged token's id, which is also its rank."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        self._keys = np.zeros(1 << (4 * len(merged)).bit_length(), np.int64)
        self._merged = np.full(len(self._keys), _NO_MERGE, np.int32)
        keys, slots = self._locate(left, right)
        while len(keys):
            is_free = self._merged[slots] == _NO_MERGE
            self._keys[slots[is_free]] = keys[is_free]
            inserted = is_free & (self._keys[slots] == keys)
            self._merged[slots[inserted]] = merged[inserted]
            keys = keys[~inserted]
            merged = merged[~inserted]
            slots = (slots[~inserted] + 1) % len(self._keys)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or ``_NO_MERGE`` (greater than any rank) if it does not form a token."""
        keys, slots = self._locate(left.ravel(), right.ravel())
        pending = np.arange(len(keys))
        while len(pending):
            probed = slots[pending]
            pending = pending[
                (self._keys[probed] != keys[pending])
                & (self._merged[probed] != _NO_MERGE)
            ]
            slots[pending] = (slots[pending] + 1) % len(self._keys)
        return self._merged[slots].reshape(left.shape)

    def _locate(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = (left.astype(np.int64) << 32) | right
        return keys, splitmix64(keys.view(np.uint64)).view(np.int64) & (
            len(self._keys) - 1
        )


class Vocabulary:
    """A BPE vocabulary: byte strings with their ranks (also used as token ids) and a pre-tokenization pattern."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)) or sorted(
            ranks.values()
        ) != [*range(len(ranks))]:
            raise ValueError(
                "a vocabulary needs all 256 single bytes, and ranks that count up from 0"
            )
        self._ranks = dict(ranks)
        self._pattern = regex.compile(pattern)
        if self._pattern.groups:
            raise ValueError("the split pattern can't have capturing groups")
        self._tokens = RaggedArray.of_texts(
            pa.array(sorted(ranks, key=ranks.get), pa.binary())
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = [
            (ranks[token[:split_pos]], ranks[token[split_pos:]], rank)
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        ]
        self._pairs = MergeTable(*np.array(merges, np.int32).reshape(-1, 3).T)

    @classmethod
    def read(cls, path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Read a local rank file with one base64-encoded token and its rank per line."""
        lines = [
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        ]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: Sequence[str]) -> RaggedArray:
        """Encode each text as a row of token ids."""
        pieces = [self._pattern.findall(text, concurrent=False) for text in texts]
        dict_array = (
            pa.array(list(chain.from_iterable(pieces)), pa.string())
            .cast(pa.binary())
            .dictionary_encode()
        )
        ids_by_piece = self._encode_pieces(dict_array.dictionary).take(
            dict_array.indices.to_numpy()
        )
        return RaggedArray(
            ids_by_piece.values, ids_by_piece.offsets[np.cumsum([0, *map(len, pieces)])]
        )

    def decode(self, ids: RaggedArray) -> RaggedArray:
        """Decode each row of token ids to bytes."""
        if not ((ids.values >= 0) & (ids.values < len(self._ranks))).all():
            raise ValueError("a token id is null or not in the vocabulary")
        token_bytes = self._tokens.take(ids.values)
        return RaggedArray(token_bytes.values, token_bytes.offsets[ids.offsets])

    def _encode_pieces(self, pieces: pa.Array) -> RaggedArray:
        """Encode each piece. A piece in the vocabulary maps to one token, even if no merge sequence produces it."""
        vocab_ids = (
            pc.index_in(pieces, self._tokens.to_binary()).fill_null(_PADDING).to_numpy()
        )
        data = RaggedArray.of_texts(pieces)
        widths = np.where(
            vocab_ids == _PADDING, 2 ** np.ceil(np.log2(np.maximum(data.lengths, 2))), 0
        ).astype(int)
        encoded = [(np.flatnonzero(widths == 0), vocab_ids[widths == 0, None])]
        for width in np.unique(widths[widths > 0]):
            rows = np.flatnonzero(widths == width)
            if width > MAX_MATRIX_WIDTH:
                encoded += [
                    ([row], self._merge_from_heap(pieces[row].as_py())[None])
                    for row in rows
                ]
                continue
            bucket = data.take(rows)
            matrix = np.full((len(rows), width), _PADDING, np.int32)
            matrix[np.arange(width) < bucket.lengths[:, None]] = self._byte_ids[
                bucket.values
            ]
            encoded += self._merge_rows(rows, matrix)
        ids = np.concatenate([matrix[matrix != _PADDING] for _, matrix in encoded])
        lengths = np.concatenate(
            [(matrix != _PADDING).sum(axis=1) for _, matrix in encoded]
        )
        return RaggedArray.of_lengths(ids, lengths).take(
            np.argsort(np.concatenate([rows for rows, _ in encoded]))
        )

    def _merge_rows(
        self, rows: np.ndarray, ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Apply BPE merges, yielding row indices and padded token ids as rows become fully merged."""
        # Pad both ends so every merged token has two neighbours.
        ids = np.pad(ids, [(0, 0), (1, 1)], constant_values=_PADDING)
        ranks = self._pairs.ranks(ids[:, :-1], ids[:, 1:])
        while len(rows):
            pos = ranks.argmin(axis=1)
            merged = ranks[np.arange(len(rows)), pos]
            can_merge = merged != _NO_MERGE
            if not can_merge.all():
                yield rows[~can_merge], ids[~can_merge]
                rows, ids, ranks, pos, merged = (
                    array[can_merge] for array in (rows, ids, ranks, pos, merged)
                )
            is_before_merge = np.arange(ids.shape[1] - 1) < pos[:, None]
            ids = np.where(is_before_merge, ids[:, :-1], ids[:, 1:])
            ranks = np.where(is_before_merge[:, :-1], ranks[:, :-1], ranks[:, 1:])
            row_idx = np.arange(len(rows))
            ids[row_idx, pos] = merged
            ranks[row_idx, pos - 1] = self._pairs.ranks(ids[row_idx, pos - 1], merged)
            ranks[row_idx, pos] = self._pairs.ranks(merged, ids[row_idx, pos + 1])

    def _merge_from_heap(self, piece: bytes) -> np.ndarray:
        """Apply the same merge sequence as ``_merge_rows`` in O(n log n) time. Tokens are keyed by start offset."""
        end_by_start = {start: start + 1 for start in range(len(piece))}
        start_by_end = {end: start for start, end in end_by_start.items()}
        heap: list[tuple[int, int, int, int]] = []

        def push_candidate(boundary: int) -> None:
            if boundary in start_by_end and boundary in end_by_start:
                start = start_by_end[boundary]
                end = end_by_start[boundary]
                if (rank := self._ranks.get(piece[start:end])) is not None:
                    heapq.heappush(heap, (rank, start, boundary, end))

        for boundary in range(1, len(piece)):
            push_candidate(boundary)
        while heap:
            _, start, boundary, end = heapq.heappop(heap)
            if (
                end_by_start.get(start) == boundary
                and end_by_start.get(boundary) == end
            ):
                del end_by_start[boundary], start_by_end[boundary]
                end_by_start[start], start_by_end[end] = end, start
                push_candidate(start)
                push_candidate(end)
        return np.array(
            [self._ranks[piece[start:end]] for start, end in end_by_start.items()],
            np.int32,
        )


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace the ``text`` column with ``token_ids``, overwriting any existing ``token_ids`` column.

    Null and empty texts produce an empty array, and special tokens are treated as ordinary text. Each text is encoded
    in full, using about 30x its size in memory. Other columns are passed through, and duplicate rows are preserved.
    """
    input_df = docs.drop("token_ids").withColumn("text", text_or_empty())

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _BATCH_BYTES):
            ids = vocabulary.encode(batch["text"].to_pylist())
            yield batch.drop_columns("text").append_column("token_ids", ids.to_lists())

    return _append_column_in_arrow(
        input_df,
        encode_batches,
        StructField("token_ids", ArrayType(IntegerType())),
        source="text",
        keeps=False,
    )


def decode_documents(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, overwriting any existing column of that name.

    The output is binary because a partial token sequence may end in the middle of a character. A null array is treated
    as empty, and an out-of-vocabulary id fails the job.
    """
    input_df = encoded_df.drop("decoded")

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "token_ids"):
            lengths = pc.list_value_length(batch["token_ids"]).fill_null(0).to_numpy()
            ids = RaggedArray.of_lengths(
                batch["token_ids"].flatten().fill_null(_PADDING).to_numpy(), lengths
            )
            yield batch.append_column("decoded", vocabulary.decode(ids).to_binary())

    return _append_column_in_arrow(
        input_df,
        decode_batches,
        StructField("decoded", BinaryType()),
        source="token_ids",
        keeps=True,
    )


def _append_column_in_arrow(
    df: DataFrame,
    batch_fn: Callable,
    new_field: StructField,
    *,
    source: str,
    keeps: bool,
) -> DataFrame:
    """Apply a batch function that appends a column. ``keeps`` indicates whether it retains its ``source`` column.

    ``mapInArrow`` does not support names with dots or backticks, so other columns are temporarily renamed by position.
    """
    original_names = {
        name if name == source else f"column_{i}": name
        for i, name in enumerate(df.columns)
    }
    renamed_df = df.toDF(*original_names)
    fields = [field for field in renamed_df.schema if keeps or field.name != source]
    result_df = renamed_df.mapInArrow(batch_fn, StructType([*fields, new_field]))
    return result_df.toDF(
        *[original_names[field.name] for field in fields], new_field.name
    )
