"""Run many small jobs concurrently, since single-threaded query planning dominates their runtime."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from shardmill.catalog import discover_jobs

_THREADS = 4


def run_selected_jobs(
    request: pytest.FixtureRequest, spark: SparkSession, data_dir: str
) -> Iterator[dict[str, Future]]:
    """Submit jobs and yield futures for their Arrow results, keyed by job name. Intended for use in a fixture.

    Job names come from the `name` parameter of the selected tests in the requesting module.
    """
    job_names = sorted(
        {
            test.callspec.params["name"]
            for test in request.session.items
            if test.module is request.module
        }
    )
    jobs_by_name = discover_jobs()
    pool = ThreadPoolExecutor(_THREADS)
    yield {
        name: pool.submit(
            lambda job: job(spark, data_dir).toArrow(), jobs_by_name[name]
        )
        for name in job_names
    }
    pool.shutdown(cancel_futures=True)
