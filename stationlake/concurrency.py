"""Run independent Spark jobs concurrently so that small jobs can share the cluster."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Call ``job`` on each item concurrently, inheriting the caller's job group and scratch scope.

    Uses up to one thread per item, so ``items`` should be small. An exception is raised only after
    all calls have finished.
    """
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
    return [future.result() for future in futures]
