"""Concurrent submission of independent Spark jobs to keep the cluster utilized."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8


def run_concurrently(jobs: Sequence[Callable[[], Result]]) -> list[Result]:
    """Run all jobs to completion and return their results in order, or raise the first failure.

    The jobs inherit the caller's job group, so cancelling the caller cancels them too.
    """
    if len(jobs) <= 1:
        return [job() for job in jobs]
    inherit_job_group = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inherit_job_group(job)) for job in jobs]
    return [future.result() for future in futures]
