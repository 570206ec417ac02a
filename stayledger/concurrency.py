"""Run independent Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Submit all actions at once, so that straggler tasks and output commits do not leave the cluster idle.

    Returns the results in submission order. A failure is raised only after all actions have finished.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
