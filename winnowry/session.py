"""Helpers for creating a SparkSession and running independent Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 8

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording a Python call site for every expression makes building plans several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs run many small, similar query plans, so cache and reuse the generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for these jobs. None of the settings affect job results."""
    builder = SparkSession.builder.appName("winnowry").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_parallelism(spark: SparkSession) -> int:
    """Return a task count large enough to use every core."""
    return max(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)


@contextmanager
def concurrently(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield a ``submit(func, *args)`` callable that runs Spark jobs concurrently in the caller's job group.

    On exit, wait for all submitted calls and raise the first failure.
    """
    futures: list[Future] = []
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:

        def submit(func: Callable, *args, **kwargs) -> Future:
            futures.append(
                pool.submit(inheritable_thread_target(spark)(func), *args, **kwargs)
            )
            return futures[-1]

        yield submit
    for future in futures:
        future.result()
