from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import Any

import pytest
from pyspark.sql import SparkSession

from sensorloom.operators.series import SLICE_ROWS_SETTING
from sensorloom.session import create_isolated_session
from tests.awkward_tables import awkward_tables, write_tables

# Thousands of tiny jobs generate more classes than the default code cache holds.
JVM_OPTIONS = "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """A session with a non-UTC time zone. Results must not depend on the session time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "OFF")
        .config("spark.sql.shuffle.partitions", "3")
        .config("spark.default.parallelism", "3")
        .config("spark.sql.session.timeZone", "America/Chicago")
        .getOrCreate()
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def slicing(spark) -> SparkSession:
    """A session that treats keys with only a few rows as skewed and splits them into slices."""
    return create_isolated_session(
        spark, {SLICE_ROWS_SETTING: "4", "spark.sql.shuffle.partitions": "6"}
    )


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward_tables())


@pytest.fixture(scope="session")
def started_cases() -> Iterator[tuple[ThreadPoolExecutor, dict]]:
    pool = ThreadPoolExecutor(4)
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def side_by_side(
    request, spark, started_cases
) -> Callable[[Callable[[str], Any]], Any]:
    """Run ``task(name)`` concurrently for this test's selected cases and return this case's result.

    Small Spark jobs are dominated by single-threaded query planning, so this saves minutes.
    """
    pool, futures = started_cases
    test = request.node

    def run_concurrently(task: Callable[[str], Any]) -> Any:
        for case in request.session.items:
            if (
                getattr(case, "function", None) is test.function
                and case.nodeid not in futures
            ):
                futures[case.nodeid] = pool.submit(task, case.callspec.params["name"])
        return futures[test.nodeid].result()

    return run_concurrently
