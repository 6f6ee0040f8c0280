"""Tests for sentiment scorers and prompts. All model responses and the API token are fake."""

from __future__ import annotations

import io
import json
import urllib.request
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from custview.plans import sentiment
from custview.sentiment import classifier, replies
from custview.sentiment.batch import batch_scorer
from custview.sentiment.clients import HttpClient, with_retries
from custview.sentiment.hosted import HostedScorer, ModelUnavailableError, live_model
from custview.sinks.tables import Table, VersionedFolder
from tests import odd_tables
from tests.support import (
    assert_rows_equal,
    timestamp_at,
    collect_dicts,
    create_df,
    run_reference_sql,
)

FEEDBACK_SCHEMA = "number int, feedback string"
SENTIMENT_BY_RATING = {
    1: "Negative",
    2: "Negative",
    3: "Neutral",
    4: "Positive",
    5: "Positive",
}
INSTRUCTION = "Classify sentiment (Positive / Negative / Neutral) for each line:\n\n"


def test_batch_scorer_passes_bounded_non_empty_batches(spark):
    def classify_batch(texts):
        assert 1 <= len(texts) <= 4
        return [f"It is {text}." for text in texts]

    texts = ["positive", "NEGATIVE", "neutral", "unclear"] * 5
    scored_df = batch_scorer(classify_batch, 4)(
        create_df(spark, FEEDBACK_SCHEMA, enumerate(texts)).repartition(
            8, F.col("number") < 9
        )
    )

    labels = ["Positive", "Negative", "Neutral", "Unknown"] * 5
    assert_rows_equal(scored_df, zip(range(20), texts, labels))


@pytest.mark.parametrize(
    ("answers", "positives"),
    [(None, 0), ([], 0), (["Positive", None], 1), (["Positive"] * 9, 3)],
)
def test_missing_or_extra_predictions_preserve_row_count(spark, answers, positives):
    scored_df = batch_scorer(lambda texts: answers)(
        create_df(spark, FEEDBACK_SCHEMA, enumerate("abc")).coalesce(1)
    )
    assert_rows_equal(
        scored_df.select("sentiment"),
        [("Positive",)] * positives + [("Unknown",)] * (3 - positives),
    )


def test_prompts_include_each_feedback_once_in_line_order(spark, data_dir, tmp_path):
    rows = collect_dicts(
        sentiment.build_sentiment_prompts(spark, data_dir, str(tmp_path))
    )

    batches = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["line_no"]):
        assert row["prompt_line"] == "- " + row["feedback"].replace("\r", " ").replace(
            "\n", " "
        )
        batches[row["batch_id"]].append(row)
    assert_rows_equal(
        [tuple(row.values())[:2] for row in rows],
        run_reference_sql(data_dir, "curated_feedback").select([0, 1]),
    )
    assert len(batches) <= 1 + len(rows) / 45
    for batch in batches.values():
        prompt = INSTRUCTION + "".join(row["prompt_line"] + "\n" for row in batch)
        assert [row["line_no"] for row in batch] == list(
            range(1, len(batch) + 1)
        ) and len(batch) <= 50
        assert [row["prompt"] for row in batch] == [prompt] + [None] * (len(batch) - 1)

    files = tmp_path.glob("*/part-*")
    requests = [
        tuple(json.loads(line).items())
        for file in files
        for line in file.read_bytes().splitlines()
    ]
    assert_rows_equal(
        requests,
        [
            (("message", batch[0]["prompt"]), ("max_tokens", 200), ("temperature", 0.3))
            for batch in batches.values()
        ],
    )


@pytest.fixture
def echoing_model():
    """Return a stub model that echoes each input text and adds a preamble line if any text is 'chatty'."""

    def respond(body):
        lines = json.loads(body)["message"].split("\n")[2:]
        return json.dumps(
            {"text": "\n".join(["Sure, all positive:"] * ("- chatty" in lines) + lines)}
        )

    return respond


@pytest.fixture
def self_labelled():
    """Return a mapping from distinct texts to labels, where each text ends with its label."""
    return {
        f"{index}\n{label.lower()}": label
        for index in range(100)
        for label in ("Positive", "Negative", "Neutral")
    }


def test_hosted_scorer_maps_responses_to_inputs_unless_misaligned(
    spark, tmp_path, echoing_model, self_labelled
):
    texts = ["chatty", *self_labelled]
    scorer = HostedScorer(
        spark,
        live_model(echoing_model),
        str(tmp_path),
        batch_sizes=[5],
        calls_per_commit=25,
    )

    scored_df = scorer(create_df(spark, FEEDBACK_SCHEMA, enumerate(texts)))

    [misaligned_call] = [
        call
        for call in collect_dicts(scorer.calls.read())
        if "Sure" in call["response_body"]
    ]
    unknown_labels = {
        row["feedback"]: "Unknown" for row in misaligned_call["batch_rows"]
    }
    assert_rows_equal(
        scored_df,
        [
            (index, text, (self_labelled | unknown_labels)[text])
            for index, text in enumerate(texts)
        ],
    )
    assert (
        replies.audit_replies(scorer.calls.read()).where("outcome = 'long'").count()
        == 1
    )


def test_misaligned_batches_are_split_and_scored_texts_are_not_resent(
    spark, tmp_path, echoing_model, self_labelled
):
    texts = ["chatty", None, *self_labelled, *self_labelled]
    scorer = HostedScorer(spark, live_model(echoing_model), str(tmp_path))

    scored_df = scorer(create_df(spark, FEEDBACK_SCHEMA, enumerate(texts)))
    scorer(create_df(spark, FEEDBACK_SCHEMA, enumerate(self_labelled)))

    assert_rows_equal(
        scored_df,
        [
            (index, text, self_labelled.get(text, "Unknown"))
            for index, text in enumerate(texts)
        ],
    )
    assert_rows_equal(
        replies.aligned_answers(scorer.calls.read()).select("feedback", "sentiment"),
        self_labelled.items(),
    )


def test_model_outage_raises_instead_of_returning_unknown(spark, tmp_path):
    scorer = HostedScorer(
        spark,
        live_model(lambda body: '{"message": "too many requests"}'),
        str(tmp_path),
    )

    with pytest.raises(ModelUnavailableError, match="3 texts got no reply"):
        scorer(create_df(spark, FEEDBACK_SCHEMA, enumerate("abc")))
    assert scorer.calls.read().count() == 1


def test_model_outage_skips_remaining_requests(spark, tmp_path, self_labelled):
    scorer = HostedScorer(
        spark,
        live_model(lambda body: ""),
        str(tmp_path),
        batch_sizes=[1],
        calls_per_commit=50,
    )

    with pytest.raises(ModelUnavailableError):
        scorer(create_df(spark, FEEDBACK_SCHEMA, enumerate(self_labelled)))
    assert len(scorer.calls.versions()) == 1


@pytest.mark.parametrize("allowance", [0.0, 0.5])
def test_model_outage_is_detected_despite_duplicate_texts(spark, tmp_path, allowance):
    scorer = HostedScorer(
        spark,
        live_model(lambda body: ""),
        str(tmp_path),
        max_unanswered_share=allowance,
    )
    with pytest.raises(ModelUnavailableError, match="10 texts"):
        scorer(create_df(spark, FEEDBACK_SCHEMA, enumerate("abcdefghij" * 100)))


def test_replays_recorded_responses_and_flags_unanswered_texts(spark, tmp_path):
    recorded_responses = [
        *(
            ("a b", body)
            for body in ("Negative", "**Positive**", "Sure:\nNeutral", None)
        ),
        *(
            ("chatty", "Sure:\nNegative"),
            ("evasive", "Hard to say"),
            ("failed", None),
            ("plain", " neutral\n"),
        ),
    ]
    expected = {
        "a\nb": ("Positive", True),
        "evasive": ("Unknown", True),
        "plain": ("Neutral", True),
    }
    expected |= dict.fromkeys(
        ["chatty", "failed", "never recorded"], ("Unknown", False)
    )
    tables = {
        "customer_records": [
            ("1", "Ann", "Oslo", None, None, None, "f", timestamp_at())
        ],
        "feedback_records": [
            ("1", "3", text, None, "f", timestamp_at()) for text in expected
        ],
        "model_replies": [
            (index, f"- {text}", json.dumps({"text": body}))
            for index, (text, body) in enumerate(recorded_responses)
        ],
    }
    for texts in (expected, ["chatty", "failed", "plain"]):
        feedback = [row for row in tables["feedback_records"] if row[2] in texts]
        data_dir = odd_tables.write(tmp_path, tables | {"feedback_records": feedback})
        scored_df = sentiment.hosted_model_sentiment(spark, data_dir)
        assert_rows_equal(scored_df, [(1, text, 3, *expected[text]) for text in texts])


def test_recorded_model_sentiment_agrees_with_ratings(spark, medium_dir):
    rows = collect_dicts(sentiment.hosted_model_sentiment(spark, medium_dir))

    assert_rows_equal(
        [tuple(row.values())[:3] for row in rows],
        run_reference_sql(medium_dir, "curated_feedback").select([0, 1, 2]),
    )
    assert sum(row["is_answered"] for row in rows) >= 0.95 * len(rows)
    assert sum(
        row["sentiment"] == SENTIMENT_BY_RATING[row["rating"]] for row in rows
    ) >= 0.75 * len(rows)


def test_http_client_posts_json_and_retries_on_timeout(monkeypatch):
    requests = []

    def flaky_urlopen(request, timeout):
        requests.append(request)
        if len(requests) != 2:
            raise TimeoutError("no answer")
        return io.BytesIO(b'{"text": "Positive"}')

    monkeypatch.setattr(urllib.request, "urlopen", flaky_urlopen)
    monkeypatch.setenv("CUSTVIEW_MODEL_TOKEN", "made-up")
    client = with_retries(
        HttpClient("https://model.invalid/chat"), first_pause_seconds=0
    )

    assert json.loads(client("{}")) == {"text": "Positive"}
    assert json.loads(client("{}")) == {"message": "no answer"}
    assert (
        len(requests),
        requests[0].data,
        requests[0].get_header("Authorization"),
    ) == (5, b"{}", "Bearer made-up")


def test_classifier_accuracy_on_time_based_holdout(spark, medium_dir):
    rows = collect_dicts(sentiment.train_sentiment_model(spark, medium_dir))

    assert len(rows) >= 200
    assert sum(row["actual"] == row["predicted"] for row in rows) >= 0.85 * len(rows)


def test_saved_classifier_agrees_with_ratings(spark, medium_dir):
    rows = collect_dicts(sentiment.apply_sentiment_model(spark, medium_dir))

    assert_rows_equal(
        [tuple(row.values())[:3] for row in rows],
        run_reference_sql(medium_dir, "curated_feedback").select([0, 1, 2]),
    )
    assert all(1 / 3 <= row["confidence"] <= 1 for row in rows)
    assert sum(
        row["sentiment"] == SENTIMENT_BY_RATING[row["rating"]] for row in rows
    ) >= 0.75 * len(rows)


def test_classifier_with_missing_class_ignores_case_and_handles_negation(
    spark, tmp_path
):
    training_rows = [("bad", "Negative"), ("not bad", "Neutral")] * 3
    model_store = VersionedFolder(spark, str(tmp_path))
    classifier.save(
        classifier.train(
            create_df(spark, "feedback string, actual string", training_rows)
        ),
        model_store,
    )

    scored_df = classifier.model_scorer(classifier.load(model_store))(
        create_df(spark, FEEDBACK_SCHEMA, enumerate(["BAD!", "Not Bad"]))
    )
    assert_rows_equal(scored_df, [(0, "BAD!", "Negative"), (1, "Not Bad", "Neutral")])


def test_predicts_unknown_without_training_data(spark, tmp_path):
    tables = odd_tables.generate_tables(seed=2)
    holdout_labels = [
        row for row in tables["sentiment_labels"] if row[-1] >= sentiment.TRAINING_UNTIL
    ]
    data_dir = odd_tables.write(tmp_path, tables | {"sentiment_labels": holdout_labels})
    assert_rows_equal(
        sentiment.train_sentiment_model(spark, data_dir).select("predicted").distinct(),
        [("Unknown",)],
    )

    odd_tables.write(tmp_path, tables | {"sentiment_labels": []})
    assert_rows_equal(
        sentiment.apply_sentiment_model(spark, data_dir)
        .select("sentiment", "confidence")
        .distinct(),
        [("Unknown", None)],
    )
