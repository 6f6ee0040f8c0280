from __future__ import annotations

import os
import sys
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from custview.plans.catalog import Query
from custview.session import build_session, session_settings
from tests import odd_tables

# Disable automatic broadcast joins and use a session time zone far from UTC.
NON_DEFAULT_SPARK_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "Australia/Adelaide",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    shared_dir = tmp_path_factory.mktemp("shared")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # Test jobs are too short to benefit from full JIT optimisation, and they spawn a process per file.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC"
                + " -Djdk.lang.Process.launchMechanism=VFORK"
                * (sys.platform == "linux")
            ),
            "spark.checkpoint.dir": str(shared_dir),
            "spark.sql.warehouse.dir": str(shared_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def get_sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001 and sf0.01",
            returncode=4,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return odd_tables.write(
        tmp_path_factory.mktemp("odd"), odd_tables.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return odd_tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def unusual_session(spark: SparkSession) -> Iterator[None]:
    with session_settings(spark, NON_DEFAULT_SPARK_CONF):
        yield


@pytest.fixture(params=["small_dir", "odd_dir", "empty_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Return each dataset directory in turn: sample, edge-case (with the non-default Spark config) and empty."""
    if request.param == "odd_dir":
        request.getfixturevalue("unusual_session")
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results_of(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    small_dir: str,
    odd_dir: str,
    empty_dir: str,
) -> Iterator[Callable[[Query], list[tuple[str, pa.Table]]]]:
    """Yield a lookup of a query's (directory, result) per ``data_dir``. A module's queries run concurrently."""

    def run_query(query: Query, input_dir: str) -> tuple[str, pa.Table]:
        session = spark.newSession()
        with session_settings(
            session, NON_DEFAULT_SPARK_CONF if input_dir == odd_dir else {}
        ):
            return input_dir, query(session, input_dir).toArrow()

    module_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    queries = [
        test.callspec.params["query"]
        for test in module_tests
        if "results_of" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(os.cpu_count())
    futures = {
        query: [
            pool.submit(run_query, query, input_dir)
            for input_dir in (small_dir, odd_dir, empty_dir)
        ]
        for query in queries
    }
    yield lambda query: [future.result() for future in futures[query]]
    pool.shutdown(cancel_futures=True)
