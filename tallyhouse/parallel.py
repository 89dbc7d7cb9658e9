"""Concurrent Spark job submission, so that small jobs do not wait for large ones."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_in_parallel[Result](
    spark: SparkSession, *jobs: Callable[[], Result]
) -> list[Result]:
    """Run independent jobs concurrently. Once all finish, return their results in order or raise the first error."""
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]


def run_with_ordered_commits[Result](
    spark: SparkSession, *jobs: Callable[..., Result]
) -> list[Result]:
    """Like :func:`run_in_parallel`, for jobs that may run concurrently but must commit in order.

    Each job receives ``await_turn``, a callable that blocks until the previous job succeeds and raises
    if it fails. The first job receives ``None``.
    """
    futures: list[Future[Result]] = []
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        for job in jobs:
            await_turn = futures[-1].result if futures else None
            target = inheritable_thread_target(spark)(job)
            futures.append(
                pool.submit(copy_context().run, target, await_turn=await_turn)
            )
    return [future.result() for future in futures]
