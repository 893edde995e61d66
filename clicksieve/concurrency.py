"""Run independent Spark actions concurrently so that small jobs do not leave cores idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 8


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the actions concurrently in the caller's session and job group, and return their results in order."""

    def run(action: Callable[[], Any]) -> Any:
        # Without an active session, a thread plans with Spark's defaults and may use them to size the codegen cache.
        spark._jsparkSession.setActiveSession(spark._jsparkSession)
        return action()

    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(run), action
            )
            for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[Any], Any], items: Iterable[Any]
) -> list[Any]:
    """Apply ``action`` to each item concurrently and return the results in order."""
    return run_concurrently(spark, *[partial(action, item) for item in items])
