"""Run independent Spark jobs concurrently, so that small tables do not wait for large ones."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 12
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

Item = TypeVar("Item")
Result = TypeVar("Result")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def run_concurrently(spark: SparkSession, *tasks: Callable[[], Any]) -> list[Any]:
    """Run the tasks concurrently in the caller's job group and return their results in order.

    Waits for all tasks before returning or raising, so no write continues after a job has failed.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Apply `func` to each distinct item concurrently and return the results keyed by item."""
    items = list(dict.fromkeys(items))
    return dict(
        zip(items, run_concurrently(spark, *(partial(func, item) for item in items)))
    )
