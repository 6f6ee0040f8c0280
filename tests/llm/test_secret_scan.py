"""Tests for secret scanning. All credentials are fake, randomly generated values."""

from __future__ import annotations

import random
import string

import pytest
from pyspark.sql import functions as F

from custview.llm.secret_scan import (
    SecretForest,
    build_corpus_dictionary,
    extract_features,
    scan_secrets,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    with_conflicting_columns,
    documents,
    with_duplicate_and_null_ids,
)
from tests.support import collect_dicts, create_df

FINDING_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)
WORDS = "account balance customer factory handler manager payment service".split()
FAKE_SECRET_KEY = "q7Rm2XvB9kLp4WzT8nYc3HdF"


def generate_findings(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)

    def generate_finding() -> tuple:
        key = "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(10, 40))
        )
        identifier = "".join(word.title() for word in rng.choices(WORDS, k=4))
        prefix = rng.choice(['token = "', "password: ", "db://app:"])
        return rng.choice(
            [
                *[(key, prefix, '"', "app/main.py", True)] * 3,
                (key, prefix, '"', "tests/test_main.py", False),
                (key, "checksum ", "", "app/main.py", False),
                (identifier, prefix, '"', "app/main.py", False),
            ]
        )

    return [generate_finding() for _ in range(count)]


@pytest.fixture(scope="module")
def forest(spark) -> SecretForest:
    edge_case_rows = [
        (None, None, None, None, False),
        (FAKE_SECRET_KEY, "", "", "", None),
    ]
    return SecretForest.train(
        create_df(spark, FINDING_SCHEMA, generate_findings(1, 900) + edge_case_rows),
        WORDS,
        max_findings=800,
    )


def test_classifies_held_out_findings_accurately(spark, forest):
    scored_rows = collect_dicts(
        forest.score(create_df(spark, FINDING_SCHEMA, generate_findings(2, 500)))
    )
    assert sum((row["score"] >= 0.5) == row["is_secret"] for row in scored_rows) >= 490


def test_filters_false_positives_and_redacts_secrets(spark, forest):
    rows = [
        (
            0,
            f'é😀 token = "{FAKE_SECRET_KEY}" and checksum {FAKE_SECRET_KEY[::-1]}',
            "app/main.py",
        ),
        (1, f'token = "{FAKE_SECRET_KEY}"', "tests/test_main.py"),
        (2, 'token = "PaymentServiceFactoryManager"', "app/main.py"),
        (3, "connect to db://app:Zk4qP9wX2mLr@example.org", None),
    ]
    results = collect_by_id(
        scan_secrets(
            create_df(spark, "doc_id bigint, text string, path string", rows), forest
        )
    )
    assert [
        (results[n]["n_candidates"], len(results[n]["secrets"])) for n in range(4)
    ] == [(2, 1), (1, 0), (1, 0), (1, 1)]
    assert (
        results[0]["redacted"]
        == f'é😀 token = "[SECRET]" and checksum {FAKE_SECRET_KEY[::-1]}'
    )
    assert results[3]["redacted"] == "connect to db://app:[SECRET]@example.org"


def test_detects_short_passwords_with_varied_separators_and_whitespace(spark, forest):
    separators = [
        "    = ",
        "\t=\t",
        ":   ",
        " := ",
        ":=",
        " => ",
        "' => '",
        " " * 5_000 + "=" + " " * 5_000,
    ]
    docs = documents(
        spark,
        [f"é😀 password{separator}Zk4qP9wX2mLr, next" for separator in separators],
    )
    results = collect_by_id(scan_secrets(docs, forest, path="source"))
    assert [results[n]["redacted"] for n in range(len(separators))] == [
        f"é😀 password{separator}[SECRET], next" for separator in separators
    ]


def test_redacts_exact_span_of_assigned_values_adjacent_to_other_candidates(spark):
    expected = {
        "paymentServiceAdminPassword=Zk4qP9wX2mLr": "[SECRET][SECRET]",
        "paymentServiceAdminPassword=>  Zk4qP9wX2mLr": "[SECRET]>  [SECRET]",
        "https://token:Zk4qP9wX2mLr@example.org/a": "https://token:[SECRET]@example.org/a",
        f"key  = -----BEGIN PRIVATE KEY-----\n{FAKE_SECRET_KEY}\nab==\n-----END PRIVATE KEY-----": "key  = [SECRET]",
        "colour  := turquoise": "colour  := turquoise",
    }
    results = collect_by_id(
        scan_secrets(documents(spark, expected), SecretForest((), WORDS), path="source")
    )
    assert [results[n]["redacted"] for n in range(len(expected))] == list(
        expected.values()
    )


def test_scans_edge_case_and_long_texts_without_truncation(spark, forest):
    texts = [
        f'token = "{FAKE_SECRET_KEY}"',
        *EDGE_CASE_TEXTS,
        "a" * 200_000,
        "word " * 100_000 + f'token = "{FAKE_SECRET_KEY}"',
    ]
    rows = collect_dicts(
        scan_secrets(
            with_conflicting_columns(
                with_duplicate_and_null_ids(documents(spark, texts))
            ),
            forest,
            path="source",
        )
    )
    assert [row["doc_id"] for row in rows if row["secrets"]] == [
        0,
        len(texts) - 1,
        0,
        None,
    ]
    assert len(rows) == len(texts) + 2
    assert scan_secrets(documents(spark, []), forest, path="source").isEmpty()


def test_scan_plan_has_no_shuffle_or_python_udf(spark, forest):
    plan = (
        scan_secrets(documents(spark, ["a"]).coalesce(1), forest, path="source")
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert not any(node in plan.toString() for node in ("Exchange", "Python", "UDF"))


def test_untrained_forest_reports_all_candidates(spark):
    untrained_forest = SecretForest.train(create_df(spark, FINDING_SCHEMA, []))
    result_df = scan_secrets(
        documents(spark, [f"checksum {FAKE_SECRET_KEY}"]),
        untrained_forest,
        path="source",
    )
    assert result_df.first().redacted == "checksum [SECRET]"


def test_extracts_length_transition_and_coverage_features(spark):
    features = extract_features(
        F.lit("catsUp77"), F.lit(""), F.lit(""), F.lit(""), ["cat", "ats", "up"]
    )
    assert spark.range(1).select(features).first()[0][:7] == [
        8,
        3 / 8,
        1 / 8,
        1 / 8,
        2 / 8,
        0,
        4 / 8,
    ]


def test_dictionary_selects_top_words_by_document_frequency(spark):
    docs = documents(spark, ["one two two two", "one six", "ten one six 123 123", None])
    assert build_corpus_dictionary(docs, 3) == ["one", "six", "ten"]
