"""Helpers for running independent Spark actions concurrently, so that short stages do not leave executors idle."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8

# With several aggregates per column, larger groups would make the generated code too large to run efficiently.
_COLUMN_GROUP_SIZE = 6


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to each item on threads that inherit the caller's job group and scheduler pool."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        # Wrapping once per item gives each thread its own copy of the local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def map_column_groups(
    spark: SparkSession,
    agg_fn: Callable[[Sequence[str]], Mapping[str, Result]],
    columns: Sequence[str],
) -> dict[str, Result]:
    """Aggregate a materialized table's columns in concurrent groups. ``agg_fn`` returns results keyed by column."""
    groups = [
        columns[start : start + _COLUMN_GROUP_SIZE]
        for start in range(0, len(columns), _COLUMN_GROUP_SIZE)
    ]
    return {
        name: result
        for results in map_concurrently(spark, agg_fn, groups)
        for name, result in results.items()
    }
