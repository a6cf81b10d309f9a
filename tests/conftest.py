"""Shared fixtures for the local Spark session and test datasets."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import cache

import pytest
from pyspark.sql import SparkSession

from cohortflow import build_session
from cohortflow.storage import cleanup_scratch
from tests.awkward import make_edge_case_tables, write_course
from tests.runs import TABLE_JOBS, Run, get_selected_jobs
from tests.support import make_isolated_session

# The suite runs thousands of tiny jobs that finish before the optimizing JIT would pay off.
_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.sql.ui.explainMode": "simple",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": _JVM_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    cleanup_scratch(session)


@pytest.fixture(scope="session")
def scattered(spark: SparkSession) -> SparkSession:
    """A non-UTC session that mimics large tables: no auto-broadcast or partition coalescing."""
    return make_isolated_session(
        spark,
        {
            "spark.sql.shuffle.partitions": "5",
            "spark.sql.leafNodeDefaultParallelism": "8",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )


@pytest.fixture(scope="session")
def sample() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01", 4
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_course(
        tmp_path_factory.mktemp("awkward"), make_edge_case_tables(seed=2)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_course(
        tmp_path_factory.mktemp("empty"),
        {name: [] for name in make_edge_case_tables(0)},
    )


@pytest.fixture(scope="session")
def courses(
    spark, scattered, sample, awkward, empty
) -> dict[str, tuple[SparkSession, str]]:
    """Map each dataset name to its Spark session and table directory."""
    return {
        "sample": (spark, sample),
        "awkward": (scattered, awkward),
        "empty": (spark, empty),
    }


@pytest.fixture(scope="session")
def run_on(request: pytest.FixtureRequest, courses) -> Callable[[str], Run]:
    """Return a function that runs the library's jobs on a dataset, cached across all tests."""

    @cache
    def run_jobs(dataset: str) -> Run:
        session, folder = courses[dataset]
        return Run(session, get_selected_jobs(request, TABLE_JOBS), folder)

    return run_jobs
