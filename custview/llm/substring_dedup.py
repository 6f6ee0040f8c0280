"""Remove all substrings of a given length that occur more than once in a corpus, using sharded suffix arrays.

A single suffix array would need random access to the whole corpus, and merging all pairs of shards is quadratic, so the
data is sharded by content. The *anchor* (minimizer) of a window is the minimum hash of its substrings of a quarter of
the window length; equal windows have equal anchors. Consecutive windows with the same anchor form a *passage*.

1. Passages with a unique anchor cannot be duplicates and are filtered out before any text is shuffled. Only two copies
   of identical passages are searched; further copies add no information and are marked for removal directly.
2. The remaining passages are sorted by anchor and split into shards. Each shard's suffix array and longest common
   prefix (LCP) array identify the repeated windows within it.
3. Shards that share an anchor are merged by binary searching one shard for the windows of the other.

A hot anchor, shared by many distinct passages, would overload a task. Its passages are re-anchored with progressively
longer substrings, up to the full window. Anchors only control partitioning, so their hash collisions affect performance
but never the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custview.frames import stacked
from custview.llm.arrays import (
    SLICE_BYTES,
    RaggedArray,
    run_start_mask,
    ranges,
    split_batches,
    span_hashes,
)
from custview.llm.documents import select_docs_with_id, split_by_ids, text_or_empty
from custview.llm.suffix_arrays import Shard
from custview.operators.skew import skew_aware_join
from custview.session import register_pickle_by_value
from custview.sizing import KIB
from custview.workspace import StagingArea, stage

WINDOW_BYTES = 400
MAX_WINDOW_BYTES = 4 * KIB
# Anchors shared by more passages than this are split to reduce skew.
HOT_ANCHOR_THRESHOLD = 256

# Long texts are split into overlapping chunks of this many windows to bound memory use during the search.
_WINDOWS_PER_CHUNK = 256 * KIB
# The anchor never changes in periodic text, so start a new passage after about this many windows.
_WINDOWS_PER_PASSAGE = 512
_PASSAGE_SCHEMA = "doc_id bigint, start int, offset int, length int, anchor bigint, content binary, is_periodic boolean"
_PASSAGE_KEY = ["doc_id", "start", "offset", "length"]
_SPAN_SCHEMA = "doc_id bigint, start int, end int"

register_pickle_by_value(__name__)


def repeated_spans(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    *,
    crowd: int = HOT_ANCHOR_THRESHOLD,
    shard_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return the maximal byte spans covered by repeated windows as ``doc_id``, ``start`` and ``end`` (exclusive).

    Text is encoded as UTF-8. A window is repeated if it also occurs at any other position, even an overlapping one.
    Windows never cross document boundaries. All occurrences are reported, including the first. ``crowd`` (the hot
    anchor threshold) and ``shard_bytes`` only affect performance.
    """
    if not 1 <= window <= MAX_WINDOW_BYTES:
        raise ValueError(f"the window has to have 1 to {MAX_WINDOW_BYTES} bytes")
    chunks = _split_into_chunks(_as_bytes(docs), window)
    candidate_dfs = []
    duplicate_span_dfs = []
    with StagingArea(docs.sparkSession) as staging:
        for anchor_bytes in dict.fromkeys(
            [math.ceil(window / 4), window - window // 25, window]
        ):
            passage_locations, duplicate_spans = _find_shared_passages(
                chunks, window, anchor_bytes, crowd, staging
            )
            passages = staging.stage(
                _with_passage_bytes(passage_locations, chunks), ["is_crowded"]
            )
            duplicate_span_dfs.append(staging.stage(duplicate_spans))
            candidate_dfs.append(passages.where(~F.col("is_crowded")))
            chunks = passages.where("is_crowded")
            if chunks.isEmpty():
                break
        else:
            candidate_dfs.append(chunks)
        matched_spans = (
            stacked(
                df.select("anchor", "doc_id", "start", "data") for df in candidate_dfs
            )
            .repartition("anchor")
            .sortWithinPartitions("anchor")
            .mapInArrow(
                partial(_search_shards, window=window, shard_bytes=shard_bytes),
                _SPAN_SCHEMA,
            )
        )
        return stage(_merge_spans(stacked([matched_spans, *duplicate_span_dfs])))


def remove_repeated_substrings(
    docs: DataFrame, window: int = WINDOW_BYTES, **tuning_options: int
) -> DataFrame:
    """Remove the ``repeated_spans`` from every document. Repeats are detected in the original text only.

    Null text is treated as empty, and texts shorter than the window are unchanged. Rows with the same id count as one
    document rather than as duplicates of each other, but each row is returned. Rows without an id are dropped, and
    other columns are ignored.

    Returns:
        ``doc_id``, ``n_bytes``, the removed ``spans`` in order, and the ``kept`` bytes. A span boundary may split a
        character, so the bytes may not be valid UTF-8; use ``make_valid_utf8`` to convert them to text.
    """
    spans = repeated_spans(docs, window, **tuning_options)
    doc_spans = stage(
        spans.groupBy("doc_id").agg(
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
        )
    )
    affected_docs, unaffected_docs = split_by_ids(_as_bytes(docs), doc_spans)
    schema = "doc_id bigint, n_bytes bigint, spans array<struct<start: int, end: int>>, kept binary"
    deduplicated = affected_docs.join(doc_spans, "doc_id", "left").mapInArrow(
        _remove_spans, schema
    )
    empty_spans = F.array().cast(deduplicated.schema["spans"].dataType)
    return deduplicated.union(
        unaffected_docs.select("doc_id", F.length("data"), empty_spans, "data")
    )


def _as_bytes(docs: DataFrame) -> DataFrame:
    return select_docs_with_id(docs, data=text_or_empty().cast("binary"))


def _split_into_chunks(docs: DataFrame, window: int) -> DataFrame:
    last_window_start = F.length("data") - window
    starts = F.when(
        last_window_start >= 0,
        F.sequence(F.lit(0), last_window_start, F.lit(_WINDOWS_PER_CHUNK)),
    )
    data = F.substring("data", F.col("start") + 1, _WINDOWS_PER_CHUNK + window - 1)
    return docs.withColumn("start", F.explode(starts)).select(
        "doc_id", "start", data.alias("data")
    )


def _find_shared_passages(
    chunks: DataFrame, window: int, anchor_bytes: int, crowd: int, staging: StagingArea
) -> tuple[DataFrame, DataFrame]:
    """Return the passages to search in each chunk, and the spans of passages with more than two copies."""
    split_passages = partial(
        _split_into_passages, window=window, anchor_bytes=anchor_bytes
    )
    with StagingArea(chunks.sparkSession) as temp_staging:
        passages = temp_staging.stage(
            chunks.select("doc_id", "start", "data").mapInArrow(
                split_passages, _PASSAGE_SCHEMA
            )
        )
        anchor_counts = passages.groupBy("anchor").agg(
            F.sum(F.col("is_periodic").cast("int") + 1).alias("count")
        )
        shared = skew_aware_join(
            passages,
            anchor_counts.where(F.col("count") > 1),
            ["anchor"],
            "left_semi",
            spread_by=_PASSAGE_KEY,
        )
        shared = staging.stage(shared.drop("is_periodic"))

    # Duplicate input rows have the same location, so they do not count as separate occurrences.
    first = F.min(F.struct(*_PASSAGE_KEY))
    last = F.max(F.struct(*_PASSAGE_KEY))
    by_content = shared.groupBy("content", "anchor").agg(
        F.array_distinct(F.array(first, last)).alias("places"),
        ((F.count("*") > 2) & (first != last)).alias("has_more"),
    )
    by_content = staging.stage(by_content)
    duplicates = skew_aware_join(
        shared,
        by_content.where("has_more"),
        ["content"],
        "left_semi",
        spread_by=_PASSAGE_KEY,
    )
    start = F.col("start") + F.col("offset")

    hot_anchors = (
        by_content.groupBy("anchor")
        .agg((F.sum(F.size("places")) > crowd).alias("is_crowded"))
        .where("is_crowded")
    )
    flagged = skew_aware_join(
        by_content,
        staging.stage(hot_anchors),
        ["anchor"],
        "left",
        spread_by=["content"],
    ).fillna(False)
    chunk_passages = F.collect_list(
        F.struct("offset", "length", "anchor", "is_crowded")
    ).alias("passages")
    passage_locations = (
        flagged.select("*", F.inline("places"))
        .groupBy("doc_id", "start")
        .agg(chunk_passages)
    )
    return staging.stage(passage_locations), duplicates.select(
        "doc_id", start.alias("start"), (start + F.col("length")).alias("end")
    )


def _with_passage_bytes(passage_locations: DataFrame, chunks: DataFrame) -> DataFrame:
    candidates, _ = split_by_ids(
        chunks.select("doc_id", "start", "data"), passage_locations
    )
    return (
        candidates.join(passage_locations, ["doc_id", "start"])
        .dropDuplicates(["doc_id", "start"])
        .select("doc_id", "start", "data", F.inline("passages"))
        .select(
            "anchor",
            "doc_id",
            (F.col("start") + F.col("offset")).alias("start"),
            F.substring("data", F.col("offset") + 1, F.col("length")).alias("data"),
            "is_crowded",
        )
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "opens_run", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
        )
        .withColumn("run", F.count_if("opens_run").over(doc_window))
        .groupBy("doc_id", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )


def _split_into_passages(
    batches: Iterator[pa.RecordBatch], window: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split chunks, each at least one window long, into passages. A passage is periodic if its anchor repeats in it."""
    for batch in split_batches(batches, "data"):
        chunks = RaggedArray.of_texts(batch["data"])
        hashes = span_hashes(
            chunks.values, slice(None, -anchor_bytes), slice(anchor_bytes, None)
        )
        anchor_positions = _sliding_argmin(hashes, window - anchor_bytes + 1)

        window_ends = chunks.offsets[1:] - window + 1
        is_run_start = run_start_mask(anchor_positions)
        is_run_start[chunks.offsets[:-1]] = True
        run_starts = np.flatnonzero(is_run_start)
        rows = np.searchsorted(chunks.offsets, run_starts, side="right") - 1
        run_starts, rows = (
            run_starts[run_starts < window_ends[rows]],
            rows[run_starts < window_ends[rows]],
        )
        anchors = hashes[anchor_positions[run_starts]]
        offsets = run_starts - chunks.offsets[rows]

        first_runs = np.flatnonzero(
            run_start_mask(anchors)
            | run_start_mask(rows)
            | run_start_mask(offsets // _WINDOWS_PER_PASSAGE)
        )
        starts, rows = run_starts[first_runs], rows[first_runs]
        ends = (
            np.minimum(np.append(starts[1:], len(anchor_positions)), window_ends[rows])
            + window
            - 1
        )
        data = chunks.values.data
        digests = [
            xxhash.xxh3_128_digest(data[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "start": batch["start"].take(rows),
                "offset": offsets[first_runs].astype(np.int32),
                "length": (ends - starts).astype(np.int32),
                "anchor": anchors[first_runs].view(np.int64),
                "content": pa.array(digests, pa.binary()),
                "is_periodic": np.diff(first_runs, append=len(run_starts)) > 1,
            }
        )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum of each ``width`` consecutive hashes, comparing the upper 32 bits."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return minima.astype(np.uint32)


class _OpenShard(NamedTuple):
    rows: pa.RecordBatch
    anchors: np.ndarray
    shard: Shard

    def passages_of(self, anchor: int) -> slice:
        return slice(
            np.searchsorted(self.anchors, anchor),
            np.searchsorted(self.anchors, anchor, side="right"),
        )

    def spans(self) -> pa.RecordBatch:
        passages, starts, ends = self.shard.repeated_spans()
        doc_offsets = self.rows["start"].to_numpy()[passages]
        starts = (doc_offsets + starts).astype(np.int32)
        ends = (doc_offsets + ends).astype(np.int32)
        return pa.record_batch(
            {"doc_id": self.rows["doc_id"].take(passages), "start": starts, "end": ends}
        )


def _search_shards(
    batches: Iterator[pa.RecordBatch], window: int, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Find repeated spans in passages sorted by anchor. Each shard is released once its last anchor is fully read."""
    open_shards: list[_OpenShard] = []
    for batch in split_batches(batches, "data", shard_bytes):
        current = _OpenShard(
            batch,
            batch["anchor"].to_numpy(),
            Shard(RaggedArray.of_texts(batch["data"]), window),
        )
        anchor = current.anchors[0]
        yield from (
            previous.spans()
            for previous in open_shards
            if previous.anchors[-1] != anchor
        )
        open_shards = [
            previous for previous in open_shards if previous.anchors[-1] == anchor
        ]
        for previous in open_shards:
            current.shard.merge(
                current.passages_of(anchor),
                previous.shard,
                previous.passages_of(anchor),
            )
        open_shards.append(current)
    yield from (previous.spans() for previous in open_shards)


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "data"):
        texts, spans = RaggedArray.of_texts(batch["data"]), batch["spans"].fill_null([])
        starts, ends = (bound.to_numpy() for bound in spans.flatten().flatten())
        rows = np.repeat(np.arange(len(batch)), spans.value_lengths().to_numpy())
        kept_bytes = np.delete(
            texts.values, ranges(texts.offsets[rows] + starts, ends - starts)
        )
        lengths = texts.lengths - np.bincount(rows, ends - starts, len(batch)).astype(
            np.int64
        )
        yield pa.record_batch(
            [
                batch["doc_id"],
                texts.lengths,
                spans,
                RaggedArray.of_lengths(kept_bytes, lengths).to_binary(),
            ],
            ["doc_id", "n_bytes", "spans", "kept"],
        )
