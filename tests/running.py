"""Helpers to override Spark config and run jobs concurrently, since jobs on tiny data mostly wait."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrame, SparkSession
from pytest import FixtureRequest

from covershift.cli import discover_jobs

JOBS = discover_jobs()


def run_selected(
    request: FixtureRequest, run_job: Callable[[str], DataFrame]
) -> dict[str, Future]:
    """Call ``run_job(name)`` concurrently for every selected test that uses this fixture.

    Return completed futures of Arrow tables, keyed by job name.
    """
    dependent_tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    job_names = [test.callspec.params["name"] for test in dependent_tests]
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(lambda n: run_job(n).toArrow(), name)
            for name in job_names
        }


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]):
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


@contextmanager
def large_data_paths(spark: SparkSession):
    """Force large-data code paths on tiny data: multiple partitions and no size-based broadcasts."""
    settings = {
        "spark.sql.shuffle.partitions": "7",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with configured(spark, settings), patch(
        "covershift.operators.skew.MAX_BROADCAST_ROWS", 0
    ):
        yield
