"""Sentiment analysis of customer feedback."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custview.plans import customers
from custview.sentiment import classifier, prompts, replies
from custview.sentiment.clients import Client, client_from_session
from custview.sentiment.hosted import HostedScorer, live_model, recorded_model
from custview.sentiment.labels import (
    Scorer,
    build_confusion_matrix,
    filter_usable_labels,
)
from custview.sentiment.lexicon import default_scorer
from custview.sinks.tables import Table, VersionedFolder
from custview.sources.tables import read_table
from custview.workspace import run_concurrently, new_folder, stage

TRAINING_UNTIL = datetime(2024, 10, 1, tzinfo=UTC)


def score_feedback_sentiment(
    spark: SparkSession, data_dir: str, scorer: Scorer | None = None
) -> DataFrame:
    """Label each curated feedback record, using the lexicon scorer by default.

    The lexicon scorer sums the weights of a text's words. The label is Positive above 0, Negative
    below 0, Neutral at 0, and Unknown if no word is in the lexicon.
    """
    return (scorer or default_scorer(spark, data_dir))(
        _load_curated_feedback(spark, data_dir)
    )


def hosted_model_sentiment(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    client: Client | None = None,
) -> DataFrame:
    """Label each curated feedback record by prompting a hosted language model in batches.

    Requests go to ``client``, or to the endpoint in the session's ``spark.custview.model.url``, and a
    failed request aborts the job. If neither is set, the responses recorded in ``model_replies`` are replayed.
    Retries cannot recover a missing recording, so such texts are Unknown with ``is_answered`` false.
    """
    call_log_dir = out_dir or new_folder(spark, "model-calls")
    if client := client or client_from_session(spark):
        scorer = HostedScorer(spark, live_model(client), call_log_dir)
    else:
        replay_model = recorded_model(read_table(spark, data_dir, "model_replies"))
        scorer = HostedScorer(
            spark, replay_model, call_log_dir, max_unanswered_share=1.0
        )
    return scorer.label(_load_curated_feedback(spark, data_dir))


def build_sentiment_prompts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Batch curated feedback into prompts, write one JSON request per batch, and return each text's position."""
    batches = stage(
        prompts.build_prompt_batches(
            stage(_load_curated_feedback(spark, data_dir).drop("rating"))
        )
    )
    with VersionedFolder(
        spark, out_dir or new_folder(spark, "model-requests")
    ).new_version(full=True) as path:
        batches.select(prompts.request_fields()).write.json(path)
    return prompts.explode_batch_lines(batches)


def parse_sentiment_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match logged response lines to input texts by position, and parse each line into a label.

    A line is Positive, Negative or Neutral if it contains that word, checked in that order. Any
    other line is Unknown, as is a text with no corresponding response line.
    """
    return replies.parse_replies(_read_scorer_calls(spark, data_dir))


def audit_sentiment_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find model calls that failed, or whose responses are truncated or have extra lines."""
    return replies.audit_replies(_read_scorer_calls(spark, data_dir))


def attach_model_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each feedback record to its latest reliable logged label, and flag those that still need scoring."""
    return replies.attach_latest_labels(
        _load_curated_feedback(spark, data_dir), _read_scorer_calls(spark, data_dir)
    )


def unstable_sentiment_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find texts that the hosted model labels inconsistently."""
    return replies.unstable_labels(_read_scorer_calls(spark, data_dir))


def evaluate_sentiment_scorer(
    spark: SparkSession, data_dir: str, scorer: Scorer | None = None
) -> DataFrame:
    """Build a confusion matrix for a scorer against the manual labels, using the lexicon scorer by default."""
    return build_confusion_matrix(
        read_table(spark, data_dir, "sentiment_labels"),
        scorer or default_scorer(spark, data_dir),
    )


def train_sentiment_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    until: datetime = TRAINING_UNTIL,
) -> DataFrame:
    """Train and save a classifier on the manual labels before ``until``, and evaluate it on the later ones."""
    base_dir = out_dir or new_folder(spark, "sentiment-model")
    labelled_df = filter_usable_labels(read_table(spark, data_dir, "sentiment_labels"))
    model = classifier.train(labelled_df.where(F.col("labelled_at") < until))
    scored_holdout = classifier.classify(
        labelled_df.where(F.col("labelled_at") >= until), model
    )
    predictions = scored_holdout.select(
        "label_id", "actual", F.col("sentiment").alias("predicted")
    )
    run_concurrently(
        spark,
        lambda: classifier.save(model, VersionedFolder(spark, f"{base_dir}/model")),
        lambda: Table(spark, f"{base_dir}/accuracy").append(
            classifier.compute_accuracy(predictions)
        ),
    )
    return predictions


def apply_sentiment_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train on all manual labels, save and reload the model, and use it to label the curated feedback."""
    store = VersionedFolder(spark, out_dir or new_folder(spark, "sentiment-model"))
    classifier.save(
        classifier.train(
            filter_usable_labels(read_table(spark, data_dir, "sentiment_labels"))
        ),
        store,
    )
    return classifier.classify(
        _load_curated_feedback(spark, data_dir), classifier.load(store)
    )


def _load_curated_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.curate_feedback(spark, data_dir).select(
        "customer_id", "feedback", "rating"
    )


def _read_scorer_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scorer_calls")
