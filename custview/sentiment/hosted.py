"""Label feedback by prompting a hosted language model."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from custview.functions.measures import zero_if_null
from custview.operators.skew import skew_aware_join
from custview.sentiment.batch import BATCH_SIZE
from custview.sentiment.clients import Client
from custview.sentiment.labels import UNKNOWN
from custview.sentiment.prompts import build_prompt_batches, prompt_line, request_fields
from custview.sentiment.replies import aligned_answers, with_reply_lines
from custview.sinks.tables import Table
from custview.workspace import StagingArea, stage, unique_token

# Takes calls with ``call_id``, ``batch_rows`` and JSON ``request`` columns, and adds ``response_body``.
Model = Callable[[DataFrame], DataFrame]

CALL_SCHEMA = "call_id bigint, called_at timestamp, batch_rows array<struct<feedback: string>>, response_body string"


class ModelUnavailableError(RuntimeError):
    """Raised when too many requests fail. Successful calls are logged, so a restart resumes from there."""


def live_model(client: Client, num_partitions: int = 16) -> Model:
    """Return a model that sends requests from ``num_partitions`` tasks, lazily, when the result is written."""

    def send_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            responses = [client(request) for request in batch["request"].to_pylist()]
            yield batch.append_column("response_body", pa.array(responses, pa.string()))

    def invoke_model(calls: DataFrame) -> DataFrame:
        schema = StructType([*calls.schema, StructField("response_body", StringType())])
        return calls.repartition(num_partitions, "call_id").mapInArrow(
            send_requests, schema
        )

    return invoke_model


def recorded_model(recordings: DataFrame) -> Model:
    """Return a model that replays recorded single-text responses via a join, for offline use.

    Each text uses its latest single-line recording, and a batch response lists those lines in order.
    A missing recording leaves the response incomplete, so the texts are retried in smaller batches.
    """
    valid_recordings = with_reply_lines(recordings).where(F.array_size("lines") == 1)
    latest_responses = stage(
        valid_recordings.groupBy("prompt_line").agg(
            F.max_by(F.col("lines")[0], "reply_id").alias("line")
        )
    )

    def replay_responses(calls: DataFrame) -> DataFrame:
        calls = stage(calls)
        prompt_lines = calls.select(
            "call_id", F.posexplode(F.transform("batch_rows.feedback", prompt_line))
        )
        matched_lines = prompt_lines.toDF("call_id", "place", "prompt_line").join(
            latest_responses, "prompt_line"
        )
        ordered_lines = F.sort_array(F.collect_list(F.struct("place", "line")))["line"]
        body = F.to_json(F.struct(F.array_join(ordered_lines, "\n").alias("text")))
        return calls.join(
            matched_lines.groupBy("call_id").agg(body.alias("response_body")),
            "call_id",
            "left",
        )

    return replay_responses


class HostedScorer:
    """A scorer that sends each distinct text to the model once, and logs the raw responses.

    The log acts as a cache, so later steps and runs get the same label without paying for another
    call. A response without exactly one line per text may be misaligned and is ignored. Its texts
    are retried in smaller batches, and are labelled Unknown if no retry succeeds.

    Args:
        spark: The Spark session.
        model: The backend that handles the calls: a ``live_model`` or a ``recorded_model``.
        call_log_dir: Directory of the call log table. Use a new one if the model or prompt changes.
        batch_sizes: Number of texts per request for the first pass and for each retry pass.
        calls_per_commit: Number of calls logged per commit, which limits the work lost in a crash.
        max_unanswered_share: The scorer aborts as soon as more than this fraction of the distinct
            uncached texts get no response. By default, a single failure aborts it.
    """

    def __init__(
        self,
        spark: SparkSession,
        model: Model,
        call_log_dir: str,
        *,
        batch_sizes: Sequence[int] = (BATCH_SIZE, 7, 1),
        calls_per_commit: int = 10_000,
        max_unanswered_share: float = 0.0,
    ):
        self.spark = spark
        self.model = model
        self.calls = Table(spark, call_log_dir, CALL_SCHEMA)
        self.batch_sizes = batch_sizes
        self.calls_per_commit = calls_per_commit
        self.max_unanswered_share = max_unanswered_share

    def __call__(self, df: DataFrame) -> DataFrame:
        return self.label(df).drop("is_answered")

    def label(self, df: DataFrame) -> DataFrame:
        """Add ``sentiment``, and ``is_answered`` to distinguish an inconclusive response from no usable response."""
        df, max_unanswered = stage(df), None
        pending_texts = df.select("feedback").dropna().distinct()
        with StagingArea(self.spark) as staging:
            for batch_size in self.batch_sizes:
                cached_labels = aligned_answers(self.calls.read())
                pending_texts = staging.stage(
                    pending_texts.join(cached_labels, "feedback", "left_anti")
                )
                if not (pending_count := pending_texts.count()):
                    break
                max_unanswered = (
                    pending_count * self.max_unanswered_share
                    if max_unanswered is None
                    else max_unanswered
                )
                self._ask(pending_texts, batch_size, staging, max_unanswered)

        latest_label = F.max_by("sentiment", F.struct("called_at", "call_id")).alias(
            "sentiment"
        )
        labels = (
            aligned_answers(self.calls.read()).groupBy("feedback").agg(latest_label)
        )
        return skew_aware_join(
            df, labels, ["feedback"], "left", sized_like=self.calls.read()
        ).select(
            *df.columns,
            F.coalesce("sentiment", F.lit(UNKNOWN)).alias("sentiment"),
            F.isnotnull("sentiment").alias("is_answered"),
        )

    def _ask(
        self,
        texts: DataFrame,
        batch_size: int,
        staging: StagingArea,
        max_unanswered: float,
    ) -> None:
        """Send the texts in batches, and commit the calls to the log one chunk at a time."""
        num_chunks = math.ceil(texts.count() / (batch_size * self.calls_per_commit))
        call_id = F.xxhash64("batch_id", F.lit(unique_token()))
        requests = build_prompt_batches(texts, batch_size).select(
            call_id.alias("call_id"),
            "batch_rows",
            F.to_json(F.struct(*request_fields())).alias("request"),
            F.pmod(call_id, F.lit(num_chunks)).alias("portion"),
        )
        if num_chunks > 1:
            requests = staging.stage(
                requests.repartition("portion"), partition_by=["portion"]
            )

        unanswered_count = 0
        for chunk_id in range(num_chunks):
            responses = self.model(
                requests.where(F.col("portion") == chunk_id)
            ).withColumn("called_at", F.now())
            logged_calls = self.calls.append(responses.select(self.calls.schema.names))
            unanswered_count += _count_unanswered_texts(logged_calls)
            if unanswered_count > max_unanswered:
                raise ModelUnavailableError(
                    f"{unanswered_count} texts got no reply; the errors are in {self.calls.path}"
                )


def _count_unanswered_texts(calls: DataFrame) -> int:
    failed_calls = with_reply_lines(calls).where(F.col("lines").isNull())
    return failed_calls.agg(zero_if_null(F.sum(F.array_size("batch_rows")))).first()[0]
