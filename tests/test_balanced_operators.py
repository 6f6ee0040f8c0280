"""Test that skew-aware operators match their built-in Spark equivalents and produce balanced partitions."""

from __future__ import annotations
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from custview.operators import ordered
from custview.operators.linking import connected_components, link_accounts
from custview.operators.skew import skew_aware_join, deduplicate_within_batches
from custview.session import session_settings
from tests.support import assert_rows_equal, timestamp_at, create_df


@pytest.fixture
def fixed_partitions(spark):
    """Disable AQE and auto-broadcast joins so shuffle partitions stay separate, as they would at scale."""
    with session_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        yield


def get_max_partition_share(df):
    partition_counts_df = (
        df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    sizes = [row["count"] for row in partition_counts_df.collect()]
    return max(sizes) / sum(sizes)


def create_skewed_df(spark, with_duplicates=False):
    """Create a DataFrame where half of the rows have key 0 and some have a null key."""
    row_id = F.col("id")
    key = F.when(row_id % 2 == 0, 0).when(row_id % 11 > 0, row_id % 3001)
    return spark.range(12_000, numPartitions=8).select(
        key.alias("key"), (key if with_duplicates else row_id).alias("payload")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("copies", [False, True])
def test_skew_aware_join_matches_builtin_join(spark, fixed_partitions, how, copies):
    fact_df = create_skewed_df(spark, copies)
    dim_df = spark.range(0, 3001, 3).select(
        F.col("id").alias("key"), (-F.col("id")).alias("x")
    )
    assert_rows_equal(
        skew_aware_join(fact_df, dim_df, ["key"], how, has_copies=copies),
        fact_df.join(dim_df, "key", how),
    )


@pytest.mark.parametrize("copies", [False, True])
def test_skew_aware_join_distributes_hot_key(spark, fixed_partitions, copies):
    fact_df = create_skewed_df(spark, copies)
    dim_df = spark.range(3001).toDF("key")

    assert get_max_partition_share(fact_df.join(dim_df, "key")) > 0.5
    assert (
        get_max_partition_share(
            skew_aware_join(fact_df, dim_df, ["key"], has_copies=copies)
        )
        < 0.25
    )


def test_unique_keys_are_not_salted(spark, fixed_partitions):
    joined_df = skew_aware_join(spark.range(123_457), spark.range(10), ["id"])
    assert "_lane" not in joined_df._jdf.queryExecution().analyzed().toString()


@pytest.mark.parametrize("ahead", [False, True])
@pytest.mark.parametrize("by", [["group"], []])
def test_running_aggregates_match_window_functions(spark, fixed_partitions, by, ahead):
    rng = Random(5)
    groups = ["a", "a", "a", "b", None]
    values = [None, *range(50)]
    rows = [
        (
            number,
            rng.choice(groups),
            timestamp_at(rng.randrange(20)),
            rng.choice(values),
        )
        for number in range(400)
    ]
    df = create_df(
        spark, "number int, group string, time timestamp, value bigint", rows
    )
    order = [F.desc("time"), F.desc("number")] if ahead else ["time", "number"]
    window = Window.partitionBy(*by).orderBy(*order)
    value = F.col("value")
    aggregates = {
        "sum": ordered.running_sum(value),
        "max": ordered.running_max(value),
        "min": ordered.running_min(value),
    }

    partitioned = ordered.partition_by_range(df, by=by, order=["time", "number"])
    result = (
        partitioned.looking_ahead(**aggregates)
        if ahead
        else partitioned.looking_back(**aggregates)
    )

    expected_cols = [
        F.coalesce(F.sum(value).over(window), F.lit(0)),
        F.max(value).over(window),
        F.min(value).over(window),
    ]
    assert_rows_equal(result.rows(), df.select("*", *expected_cols))


def test_streaks_continue_across_range_partitions(spark, fixed_partitions):
    breaks = {
        "a": {0: False, 7: None, 8: False, 250: False},
        "b": {},
        None: {299: False},
    }
    rows = [
        (group, number, group_breaks.get(number, True))
        for group, group_breaks in breaks.items()
        for number in range(300)
    ]
    df = create_df(
        spark,
        "group string, number int, holds boolean",
        Random(3).sample(rows, len(rows)),
    )

    result = ordered.partition_by_range(
        df, by=["group"], order=["number"], numbered=True
    ).looking_both_ways(
        back={"streak": ordered.running_streak(F.col("holds"))},
        ahead={"left": ordered.running_count(F.lit(True))},
    )

    def get_expected_streak(group, number):
        return number - max(
            (position for position in breaks[group] if position <= number), default=-1
        )

    assert result.ranges == 8
    assert_rows_equal(
        result.rows(),
        [(*row, get_expected_streak(*row[:2]), 300 - row[1]) for row in rows],
    )


def test_running_aggregates_distribute_single_group_with_identical_timestamps(
    spark, fixed_partitions
):
    df = spark.range(20_000).withColumns(
        {"group": F.lit("a"), "time": F.lit(timestamp_at())}
    )

    with session_settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        partitioned = ordered.partition_by_range(df, by=["group"], order=["time", "id"])
        numbered_df = (
            partitioned.looking_back(number=ordered.running_count(F.lit(True)))
            .rows()
            .where("number = id + 1")
        )

        assert numbered_df.count() == 20_000
        assert get_max_partition_share(numbered_df) < 0.06


def test_trailing_mean_spans_block_boundaries(spark):
    df = spark.range(1, 100).select(
        F.lit("a").alias("group"), "id", (F.col("id") * F.col("id")).alias("value")
    )
    result_df = ordered.with_trailing_mean(
        df,
        by=["group"],
        position="id",
        value="value",
        length=10,
        name="mean",
        block_rows=12,
    )
    assert_rows_equal(
        result_df,
        df.withColumn(
            "mean", F.avg("value").over(Window.orderBy("id").rowsBetween(-10, -1))
        ),
    )


def test_hot_key_is_deduplicated_before_shuffle(spark):
    deduped_df = deduplicate_within_batches(create_skewed_df(spark), ["key"], "payload")

    assert deduped_df.where("key = 0").count() == 8
    assert_rows_equal(
        deduped_df.groupBy("key").max("payload"),
        create_skewed_df(spark).groupBy("key").max("payload"),
    )


def test_connected_components_span_multiple_partitions(spark):
    nodes = Random(7).sample(range(2**62, 2**62 + 5000), 900)
    chain = nodes[:600]
    star = nodes[600:850]
    cycle = nodes[850:]
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), node) for node in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    edges_df = create_df(
        spark,
        "child bigint, parent bigint",
        [(max(edge), min(edge)) for edge in edges * 2],
    )

    expected = [
        (node, min(component))
        for component in (chain, star, cycle)
        for node in component
        if node != min(component)
    ]
    assert_rows_equal(connected_components(edges_df, edges_per_task=200), expected)


def test_link_accounts_uses_all_records_and_never_matches_email_to_phone(spark):
    rows = [
        (1, " A@x ", None),
        (2, "a@X", "n/a"),
        (2, None, "+1 23"),
        (3, " ", "123"),
        (4, "123", "n/a"),
        (5, " ", None),
    ]
    groups_df = link_accounts(
        create_df(spark, "customer_id bigint, email string, phone string", rows)
    )
    assert_rows_equal(
        groups_df, [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1)]
    )
