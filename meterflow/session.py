"""SparkSession setup and helpers for shuffle cleanup, caching and concurrent actions."""

import time
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Event, Thread
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 8
# Python notifies the JVM of released object references once per second.
RELEASE_SECONDS = 1.5
# Minimum interval between periodic shuffle cleanups, and the maximum fraction of time spent on them.
SWEEP_SECONDS = 15
SWEEP_SHARE = 0.02

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Shuffled hash joins avoid a sort. AQE picks one only if every partition's measured size is within this threshold.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Folds, trials and micro-batches rerun the same plans, which overflow the default codegen cache of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Partition discovery would otherwise launch one task per daily partition.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "16",
    # Recording the Python call site of every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The library also works with any other session, regardless of its time zone."""
    builder = SparkSession.builder.appName("meterflow").config(
        map={**_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def release_shuffles(spark: SparkSession) -> None:
    """Trigger JVM garbage collection so Spark can delete the files of completed shuffles.

    Spark keeps shuffle files until their plans are garbage collected. That cannot happen until Python notifies
    the JVM that it has released its references, so this waits first. GC runs twice because a recently executed
    plan can survive one collection.
    """
    for _ in range(2):
        time.sleep(RELEASE_SECONDS)
        spark._jvm.System.gc()


@contextmanager
def sweeping_shuffles(spark: SparkSession) -> Iterator[None]:
    """Periodically clean up completed shuffles within the context, for Spark calls that run many before returning."""
    stop_event = Event()

    def run_periodic_gc():
        interval = SWEEP_SECONDS
        while not stop_event.wait(interval):
            start_time = time.monotonic()
            spark._jvm.System.gc()
            interval = max(SWEEP_SECONDS, (time.monotonic() - start_time) / SWEEP_SHARE)

    gc_thread = Thread(target=run_periodic_gc, daemon=True)
    gc_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        gc_thread.join()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame in memory or on disk for the duration of the context. Lost partitions are recomputed."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    The threads inherit the caller's context, job group and tags, so cancelling the caller cancels them too.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
