"""Concurrent execution of independent loads in one Spark session."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    workers: int,
) -> list[Result]:
    """Apply `func` to each item on `workers` threads that inherit the caller's job group and tags.

    A load with a file limit uses at most that many cores per partition, so several loads must run
    concurrently to fully utilize the cluster.
    """
    with ThreadPoolExecutor(workers) as pool:
        # Wrap once per item so that each call gets its own copy of the job's local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
