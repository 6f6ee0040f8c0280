"""Tests for sketch error bounds and model quality thresholds."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from custview.feeds import CUSTOMERS, FEEDS, PURCHASES
from custview.functions.parsing import parse_date
from custview.operators import learning, sketches
from custview.operators.curation import Feeds
from custview.plans import estimates
from custview.sources.tables import table_path
from tests import by_hand
from tests.support import (
    assert_rows_equal,
    create_df,
    run_reference_sql,
    collect_tuples,
)

CUTOFF_DATE = date(2024, 10, 1)


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    """Use the medium dataset as the regular case, since sketches only approximate on large enough inputs."""
    return request.getfixturevalue(request.param)


def load_valid_purchases(data_dir):
    return [
        row
        for row in run_reference_sql(data_dir, "checked_purchases").to_pylist()
        if row["is_valid"]
    ]


def test_active_customers(spark, data_dir):
    customer_ids_by_period = defaultdict(list)
    for row in load_valid_purchases(data_dir):
        day = row["purchase_date"]
        for period in [
            ("day", day),
            ("month", day.replace(day=1)),
            ("year", day.replace(month=1, day=1)),
        ]:
            customer_ids_by_period[period].append(row["customer_id"])

    rows = collect_tuples(estimates.approx_active_customers(spark, data_dir))

    assert_rows_equal(
        [row[:3] for row in rows],
        [(*period, len(ids)) for period, ids in customer_ids_by_period.items()],
    )
    assert all(
        row[3]
        == pytest.approx(len(set(customer_ids_by_period[row[:2]])), rel=0.05, abs=2)
        for row in rows
    )


def test_spend_quantiles(spark, data_dir):
    city_by_customer = dict(
        collect_tuples(
            run_reference_sql(data_dir, "curated_customers").select(
                ["customer_id", "city"]
            )
        )
    )
    amounts = defaultdict(list)
    for amount, customer_id in sorted(
        collect_tuples(
            run_reference_sql(data_dir, "curated_purchases").select(
                ["amount", "customer_id"]
            )
        )
    ):
        amounts[False, city_by_customer[customer_id]].append(amount)
        amounts[True, ""].append(amount)

    rows = collect_tuples(estimates.approx_spend_quantiles(spark, data_dir))

    assert_rows_equal(
        [(*row[:3], row[6]) for row in rows],
        [(*group, len(values), values[-1]) for group, values in amounts.items()],
    )
    for is_total, city, count, *quantiles, _ in rows:
        assert quantiles == sorted(quantiles)
        for percentile, value in zip((50, 90, 99), quantiles):
            rank = math.ceil(percentile * count / 100)
            tolerance = 1 + count // 500
            assert (
                value
                in amounts[is_total, city][
                    max(rank - 1 - tolerance, 0) : rank + tolerance
                ]
            )


def test_heavy_hitters(spark, data_dir):
    rows = load_valid_purchases(data_dir)
    counts = Counter(
        key
        for row in rows
        for key in [("customer", str(row["customer_id"])), ("product", row["product"])]
    )
    expected = [
        (*key, count, len(rows))
        for key, count in counts.items()
        if count * 500 >= len(rows)
    ]
    assert_rows_equal(estimates.approx_heavy_keys(spark, data_dir), expected)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    customer_id = (
        F.when(row_id % 500 == 0, -1).when(row_id % 1_001 == 1, -2).otherwise(row_id)
    )
    purchases_df = spark.range(400_000).select(
        customer_id.alias("customer_id"), F.lit("mug").alias("product")
    )

    actual = {
        row[:2]: row[2:]
        for row in collect_tuples(sketches.find_heavy_hitters(purchases_df))
    }

    assert actual.keys() == {("customer", "-1"), ("product", "mug")}
    assert actual["customer", "-1"] == (pytest.approx(800, abs=80), 400_000)


def test_column_profile(spark, data_dir):
    actual = {
        row[:2]: row[2:]
        for row in collect_tuples(estimates.approx_column_profile(spark, data_dir))
    }

    assert len(actual) == 15
    for feed in FEEDS:
        for name, values in (
            pq.read_table(table_path(data_dir, feed.table), columns=feed.columns)
            .to_pydict()
            .items()
        ):
            non_null_values = [value for value in values if value is not None]
            blank_count = sum(not by_hand.trim(text) for text in non_null_values)
            distinct_count = pytest.approx(len(set(non_null_values)), rel=0.05)
            max_length = max(map(len, non_null_values), default=None)
            assert actual[feed.name, name] == (
                len(values),
                values.count(None),
                blank_count,
                max_length,
                distinct_count,
            )


def compute_squared_distances(points, labels):
    """Return the squared Euclidean distance from each point to each cluster centroid."""
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def compute_kmeans_cost(points, seed):
    initial_centroids = np.random.default_rng(seed).choice(points, 5, replace=False)
    labels = ((points[:, None] - initial_centroids) ** 2).sum(axis=2).argmin(axis=1)
    for _ in range(200):
        labels = compute_squared_distances(points, labels).argmin(axis=1)
    return compute_squared_distances(points, labels).min(axis=1).sum()


def test_clustering_cost_is_close_to_converged_kmeans(spark, medium_dir):
    rows = collect_tuples(estimates.cluster_customer_profiles(spark, medium_dir))
    points = np.array(
        [
            (math.log1p(spend), math.log1p(count), rating)
            for _, spend, count, rating, _ in rows
        ]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = np.array([row[-1] for row in rows]) - 1
    distances = compute_squared_distances(points, labels)

    profiles = run_reference_sql(medium_dir, "profiles").select(
        ["customer_id", "total_spend", "purchase_count", "avg_rating"]
    )
    assert_rows_equal([row[:4] for row in rows], profiles.drop_null())
    assert set(labels) == set(range(5))
    assert (distances.argmin(axis=1) == labels).mean() >= 0.97
    best_cost = min(compute_kmeans_cost(points, seed) for seed in range(10))
    assert distances[np.arange(len(rows)), labels].sum() <= 1.1 * best_cost


@pytest.mark.parametrize(
    "spends",
    [[], [5], [5, 5, 9], ["1000.00", "1000.01", "1000.02", 1, 2, 2], range(1, 7)],
)
def test_assigns_one_cluster_per_distinct_point_up_to_k(spark, spends):
    schema = "customer_id bigint, total_spend decimal(28,2), purchase_count bigint, avg_rating double"
    profiles_df = create_df(
        spark,
        schema,
        [
            (customer_id, Decimal(spend), 3, 10 / 3)
            for customer_id, spend in enumerate(spends)
        ],
    )

    assignments = set(
        collect_tuples(
            learning.cluster_profiles(profiles_df).select("total_spend", "cluster_id")
        )
    )

    assert len(assignments) == len(set(spends))
    assert {cluster for _, cluster in assignments} == set(
        range(1, min(len(assignments), 5) + 1)
    )


def test_repeat_purchase_backtest(spark, data_dir):
    dates_by_customer = defaultdict(list)
    for customer_id, day in collect_tuples(
        run_reference_sql(data_dir, "curated_purchases").select(
            ["customer_id", "purchase_date"]
        )
    ):
        dates_by_customer[customer_id].append(day)
    expected = [
        (
            customer_id,
            len(prior_dates),
            (CUTOFF_DATE - max(prior_dates)).days,
            any(CUTOFF_DATE <= day < CUTOFF_DATE + timedelta(90) for day in dates),
        )
        for customer_id, dates in dates_by_customer.items()
        if (prior_dates := [day for day in dates if day < CUTOFF_DATE])
    ]

    rows = collect_tuples(estimates.predict_repeat_purchase(spark, data_dir))

    assert_rows_equal([row[:4] for row in rows], expected)
    assert all(0 <= row[4] <= 1 for row in rows)


def test_repeat_customers_rank_higher_without_data_leakage(spark, medium_dir):
    records = Feeds.read(spark, medium_dir, CUSTOMERS, PURCHASES).records
    rows = collect_tuples(
        learning.predict_repeat_purchases(Feeds(records), CUTOFF_DATE)
    )
    positive_scores, negative_scores = (
        np.array([row[4] for row in rows if row[3] is outcome])
        for outcome in (True, False)
    )
    assert (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2 >= 0.8

    pre_cutoff_records = records | {
        PURCHASES: records[PURCHASES].where(
            parse_date(F.col("purchase_date")) < CUTOFF_DATE
        )
    }
    pre_cutoff_scores = dict(
        collect_tuples(
            learning.predict_repeat_purchases(
                Feeds(pre_cutoff_records), CUTOFF_DATE
            ).select("customer_id", "probability")
        )
    )
    assert pre_cutoff_scores == pytest.approx(
        {row[0]: row[4] for row in rows}, abs=1e-9
    )


# With 88 days of history, even a regression fitted on the true outcomes reaches an AUC of only 0.76.
@pytest.mark.parametrize(("days", "least_chance"), [(88, 0.72), (1, 0.51)])
def test_meets_min_auc_with_history_shorter_than_horizon(
    spark, medium_dir, days, least_chance
):
    records = Feeds.read(spark, medium_dir, CUSTOMERS, PURCHASES).records
    records[PURCHASES] = records[PURCHASES].where(
        parse_date(F.col("purchase_date")) >= CUTOFF_DATE - timedelta(days)
    )
    rows = collect_tuples(
        learning.predict_repeat_purchases(Feeds(records), CUTOFF_DATE)
    )

    positive_scores, negative_scores = (
        np.array([row[4] for row in rows if row[3] is outcome])
        for outcome in (True, False)
    )
    assert (
        np.sign(positive_scores[:, None] - negative_scores).mean() + 1
    ) / 2 >= least_chance
