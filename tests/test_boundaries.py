"""Test reports and alerts on synthetic boundary cases against hand-computed expected results."""

from __future__ import annotations

import math
from datetime import date
from decimal import Decimal
from functools import partial

import pytest

from custview.plans import customers, monitoring, reports
from custview.workspace import run_concurrently
from tests import odd_tables
from tests.support import assert_rows_equal, timestamp_at, collect_tuples

JANUARY, FEBRUARY, APRIL = (date(2024, month, 1) for month in (1, 2, 4))
MINUTE = 1 / 60

PROFILES = [
    ("1", "Ann", "Oslo", 0),
    ("2", "Bo", "Oslo", 0),
    ("3", "Cy", "oslo", 0),
    ("4", "Di", "Rome", 0),
]
PROFILES += [
    ("1", "Ann", "Oslo", 1),
    ("1", "Ann", "Pisa", 24),
    ("1", "Ann", "Riga", 24),
    ("1", "Ann", "Oslo", 767),
]
PURCHASES = [
    ("1", "10", "mug", "2024-1-31"),
    ("1", "10", "cup", "2024-4-1"),
    ("2", "20", "pen", "2024-2-1"),
]
PURCHASES += [
    ("2", "99", "pen", "2024-2-1"),
    ("3", "10", "mug", "2024-1-1"),
    ("9", "500", "mug", "2024-1-1"),
]
FEEDBACK = [("1", "1", "bad"), ("1", "3", "good"), ("2", "5", "bad"), ("9", "1", "bad")]
# (run ID, job, status, start hour, end hour, score, failed stage). All runs are logged at hour 10.
RUNS = [
    ("a", "main", "SUCCESS", 0, 1, 90.0, None),
    ("b", "main", "FAILED", 1, 2, 89.5, "publish"),
    ("c", "main", "SUCCESS", 1.5, 2, math.nan, None),
    ("d", "main", "FAILED", 2, 3, None, "publish"),
    ("e", "main", "FAILED", 3, 3.5, None, "read"),
    ("f", "side", "SUCCESS", 4, 7, None, None),
    ("g", "side", "SUCCESS", 5, 6, None, None),
    ("h", "side", "RUNNING", 4, None, None, None),
    ("i", "side", "RUNNING", 5, None, None, None),
    ("j", "side", "RUNNING", 8, None, None, None),
]
# (minute, value) points: one 5-minute window exactly at the threshold of 5, two breaches, a gap, then another breach.
ERRORS = [
    (0, 2.5),
    (4.99, 2.5),
    (5, 3.0),
    (5, 3.0),
    (5, math.inf),
    (10, 5.5),
    (20, 7.0),
]

EXPECTED = {
    reports.report_spend_by_city: [
        (False, "Oslo", 2, 2, 3, Decimal("40.00"), 80.0),
        (False, "oslo", 1, 1, 1, Decimal("10.00"), 20.0),
        (False, "Rome", 1, 0, 0, Decimal("0.00"), 0.0),
        (True, "", 4, 3, 4, Decimal("50.00"), 100.0),
    ],
    reports.report_spend_by_month: [
        (JANUARY, 2, 2, 20, 20, None),
        (FEBRUARY, 1, 1, 20, 40, 0),
        (APRIL, 1, 1, 10, 50, None),
    ],
    reports.report_top_products: [
        ("Oslo", 1, "pen", 20, 1, 1),
        ("Oslo", 2, "cup", 10, 1, 1),
        ("Oslo", 3, "mug", 10, 1, 1),
        ("oslo", 1, "mug", 10, 1, 1),
    ],
    reports.report_top_customers: [
        (1, 1, "Ann", "Oslo", 20, 2, APRIL, 2.0, 2, "cup"),
        (2, 2, "Bo", "Oslo", 20, 1, FEBRUARY, 5.0, 1, "pen"),
        (3, 3, "Cy", "oslo", 10, 1, JANUARY, None, 0, "mug"),
    ],
    reports.report_product_ratings: [
        ("cup", 10, 1, 1, 2.0),
        ("mug", 20, 2, 1, 2.0),
        ("pen", 20, 1, 1, 5.0),
    ],
    reports.report_rating_by_city: [
        (False, "Oslo", 3, 3.0, 3.5, 1, 0, 1, 0, 1),
        (True, "", 3, 3.0, 3.5, 1, 0, 1, 0, 1),
    ],
    reports.report_sentiment_distribution: [
        (rating, label, *stats_by_label.get(label, (0, 0, 0.0)))
        for rating, stats_by_label in enumerate(
            [
                {"Negative": (2, 2, 200 / 3), "Positive": (1, 1, 100 / 3)},
                *(
                    {"Negative": (1, 1, 100.0)},
                    {},
                    {"Positive": (1, 1, 100.0)},
                    {},
                    {"Negative": (1, 1, 100.0)},
                ),
            ]
        )
        for label in ("Positive", "Negative", "Neutral", "Unknown")
    ],
    reports.unhappy_high_spenders: [
        (1, "Ann", "Oslo", 20, 2, APRIL, 2.0, 2, 1, "rating"),
        (2, "Bo", "Oslo", 20, 1, FEBRUARY, 5.0, 1, 1, "text"),
    ],
    reports.rfm_scores: [
        (1, APRIL, 2, 20, 4, 4, 2),
        (2, FEBRUARY, 1, 20, 2, 1, 2),
        (3, JANUARY, 1, 10, 1, 1, 1),
    ],
    reports.cohort_retention: [
        (JANUARY, 0, 2, 2, 100.0, 20),
        (JANUARY, 3, 2, 1, 50.0, 10),
        (FEBRUARY, 0, 1, 1, 100.0, 20),
    ],
    customers.customer_history: [
        (
            1,
            1,
            "Ann",
            "Oslo",
            None,
            None,
            None,
            timestamp_at(0),
            timestamp_at(24),
            1,
            10,
        ),
        (
            1,
            2,
            "Ann",
            "Pisa",
            None,
            None,
            None,
            timestamp_at(24),
            timestamp_at(767),
            0,
            0,
        ),
        (1, 3, "Ann", "Oslo", None, None, None, timestamp_at(767), None, 1, 10),
        (2, 1, "Bo", "Oslo", None, None, None, timestamp_at(0), None, 1, 20),
        (3, 1, "Cy", "oslo", None, None, None, timestamp_at(0), None, 1, 10),
        (4, 1, "Di", "Rome", None, None, None, timestamp_at(0), None, 0, 0),
    ],
    monitoring.alert_low_quality_runs: [("b", "main", "FAILED", None, 10.5, 10.0)],
    monitoring.alert_failed_jobs: [
        ("b", "main", timestamp_at(2), "publish", None, 1, timestamp_at(2)),
        ("d", "main", timestamp_at(3), "publish", None, 1, None),
        ("e", "main", timestamp_at(3.5), "read", None, 2, None),
    ],
    monitoring.alert_publish_failures: [
        ("main", timestamp_at(2), 1, timestamp_at(2), timestamp_at(1)),
        ("main", timestamp_at(3), 1, timestamp_at(3), timestamp_at(2)),
    ],
    monitoring.stuck_runs: [
        ("h", "side", timestamp_at(4), 360, "g", False),
        ("i", "side", timestamp_at(5), 300, None, True),
    ],
    monitoring.overlapping_runs: [
        ("b", "main", timestamp_at(1), timestamp_at(2), 1, False),
        ("c", "main", timestamp_at(1.5), timestamp_at(2), 1, False),
        ("f", "side", timestamp_at(4), timestamp_at(7), 1, True),
        ("g", "side", timestamp_at(5), timestamp_at(6), 1, False),
    ],
    monitoring.run_daily_summary: [
        ("main", date(2024, 3, 1), 5, 2, 3, 0, 2880.0, 3600.0, 89.75, None),
        ("side", date(2024, 3, 1), 5, 2, 0, 3, 7200.0, 10800.0, None, None),
    ],
    monitoring.alert_validation_failures: [
        ("shop", "Errors", timestamp_at(5 * MINUTE), 6.0, 2),
        ("shop", "Errors", timestamp_at(10 * MINUTE), 5.5, 1),
        ("shop", "Errors", timestamp_at(20 * MINUTE), 7.0, 1),
    ],
    monitoring.alarm_episodes: [
        ("errors", "shop", timestamp_at(5 * MINUTE), timestamp_at(15 * MINUTE), 2, 6.0),
        (
            "errors",
            "shop",
            timestamp_at(20 * MINUTE),
            timestamp_at(25 * MINUTE),
            1,
            7.0,
        ),
    ],
    monitoring.monitoring_alert_feed: [
        ("metric", "errors", "shop", timestamp_at(10 * MINUTE)),
        ("metric", "errors", "shop", timestamp_at(25 * MINUTE)),
        *(
            ("run", rule, "b", timestamp_at(2))
            for rule in ("job_failed", "publish_failed", "low_quality")
        ),
        *(
            ("run", rule, "d", timestamp_at(3))
            for rule in ("job_failed", "publish_failed")
        ),
        ("run", "job_failed", "e", timestamp_at(3.5)),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    tables = {
        "customer_records": [
            (*fields, None, None, None, "f", timestamp_at(hours))
            for *fields, hours in PROFILES
        ],
        "purchase_records": [
            (*fields, None, "f", timestamp_at()) for fields in PURCHASES
        ],
        "feedback_records": [
            (*fields, None, "f", timestamp_at()) for fields in FEEDBACK
        ],
        "sentiment_lexicon": odd_tables.LEXICON,
        "run_events": [
            (
                write_id,
                *fields,
                timestamp_at(start),
                end and timestamp_at(end),
                None,
                score,
                None,
                None,
                stage,
                None,
                timestamp_at(10),
            )
            for write_id, (*fields, start, end, score, stage) in enumerate(RUNS)
        ],
        "metric_points": [
            (
                timestamp_at(minute * MINUTE),
                "shop",
                "Errors",
                value,
                None,
                timestamp_at(9),
            )
            for minute, value in ERRORS
        ],
        "alarm_rules": [("errors", "Errors", "Sum", 300, 5.0)],
    }
    data_dir = odd_tables.write(tmp_path_factory.mktemp("boundaries"), tables)

    def run_query(query):
        return collect_tuples(query(spark, data_dir))

    return dict(
        zip(
            EXPECTED,
            run_concurrently(spark, *[partial(run_query, query) for query in EXPECTED]),
        )
    )


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(results, query):
    assert_rows_equal(results[query], EXPECTED[query])
