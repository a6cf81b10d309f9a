"""Run multiple jobs on one directory of tables, capturing their results and physical plans."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from cohortflow.cli import JOBS

TABLE_JOBS = {
    name: job
    for name, job in JOBS.items()
    if inspect.signature(job).return_annotation == "DataFrame"
}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written within the block."""
    plans = []

    def recording_init(writer, df, original_init=DataFrameWriter.__init__):
        plans.append(get_physical_plan(df))
        original_init(writer, df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", recording_init)
        yield plans


class Run:
    """Run jobs concurrently, since a single job on small tables leaves most cores idle.

    Attributes:
        plans: The physical plans of all DataFrames that the jobs wrote or returned.
    """

    def __init__(self, spark: SparkSession, jobs: dict[str, Callable], folder: str):
        self.folder = folder

        def record_plan(df: DataFrame) -> DataFrame:
            plans.append(get_physical_plan(df))
            return df

        with recorded_plans() as plans, ThreadPoolExecutor(6) as pool:
            self._results = {
                name: pool.submit(
                    lambda job: record_plan(job(spark, folder)).toArrow(), job
                )
                for name, job in jobs.items()
            }
        self.plans = "\n".join(plans)

    def result(self, name: str) -> pa.Table:
        """Return a job's output, or re-raise its exception if it failed."""
        return self._results[name].result()


def get_selected_jobs(
    request: pytest.FixtureRequest, jobs: dict[str, Callable]
) -> dict[str, Callable]:
    """Select jobs by the collected tests' ``name`` parameter, so that ``-k`` runs fewer jobs."""
    callspecs = [
        item.callspec for item in request.session.items if hasattr(item, "callspec")
    ]
    names = {callspec.params.get("name") for callspec in callspecs}
    return {name: job for name, job in jobs.items() if name in names} or jobs
