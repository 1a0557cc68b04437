"""Concurrent execution of independent Spark writes."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run Spark actions concurrently so that straggler tasks do not leave the cluster idle.

    Actions inherit the caller's job group, scheduler pool and temporary table scope. All actions
    finish before any exception is raised.
    """

    def run_action(action: Callable[[], T]) -> T:
        # Spark resolves Python data sources through the thread's active session.
        spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
        return action()

    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(run_action), action
            )
            for action in actions
        ]
    return [future.result() for future in futures]
