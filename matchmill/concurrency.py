"""Concurrent submission of independent Spark actions, so that straggler tasks do not leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to each item concurrently and return the results in input order.

    Worker threads inherit the caller's job group and tags, so cancelling the caller's jobs cancels theirs too.
    """
    items = list(items)
    if len(items) < 2:
        return [action(item) for item in items]
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        # Wrap each call separately, because a wrapper shares one mutable set of job properties across its threads.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def execute_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> None:
    """Run zero-argument actions concurrently using `map_concurrently`."""
    map_concurrently(spark, lambda action: action(), actions)
