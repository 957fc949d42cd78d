"""Concurrent submission of independent Spark jobs, so small jobs do not leave the cluster idle."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_THREADS = 16

Item = TypeVar("Item")
Result = TypeVar("Result")
Submit = Callable[..., Future]


@contextmanager
def side_by_side(spark: SparkSession) -> Iterator[Submit]:
    """Yield ``submit(func, *args)``, which runs ``func`` in a thread pool and returns its future.

    Calls inherit the caller's job group and tags. On exit, the block waits for all calls and then
    raises the first failure, so no writes continue in the background.
    """
    futures: list[Future] = []

    def submit(func: Callable, *args) -> Future:
        thread_target = inheritable_thread_target(spark)(func)
        futures.append(pool.submit(copy_context().run, thread_target, *args))
        return futures[-1]

    with ThreadPoolExecutor(MAX_THREADS) as pool:
        yield submit
    for future in futures:
        future.result()


def run_concurrently(spark: SparkSession, *funcs: Callable[[], Result]) -> list[Result]:
    """Run ``funcs`` concurrently and return their results in order."""
    return map_concurrently(spark, lambda func: func(), funcs)


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to all items concurrently and return the results in order."""
    with side_by_side(spark) as submit:
        futures = [submit(func, item) for item in items]
    return [future.result() for future in futures]
