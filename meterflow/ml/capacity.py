"""Admission control that keeps an application's concurrent fits within executor memory and disk capacity."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from contextvars import ContextVar
from statistics import median_high
from threading import Condition

from pyspark.sql import SparkSession

from meterflow.session import T, run_concurrently, release_shuffles, sweeping_shuffles

# Spark's tree learner caches several JVM objects per training row. Whatever does not fit in memory spills to disk
# and is deserialized again for every level of every tree.
BYTES_PER_ROW = 300

_capacity_changed = Condition()
_active_reservations: list[int] = []
_has_reservation = ContextVar("has_room", default=False)


@contextmanager
def room_for(spark: SparkSession, row_count: int) -> Iterator[None]:
    """Reserve capacity for ``row_count`` rows, blocking until they fit or no other reservation is active.

    Small fits spend most of their time waiting, so they benefit from concurrency. A large fit saturates every core.
    Reentrant: nested calls reuse the outer reservation.
    """
    if _has_reservation.get():
        yield
        return
    limit = row_limit(spark)
    with _capacity_changed:
        _capacity_changed.wait_for(
            lambda: not _active_reservations
            or sum(_active_reservations) + row_count <= limit
        )
        _active_reservations.append(row_count)
    token = _has_reservation.set(True)
    is_large = 2 * row_count > limit
    try:
        # Every level of every tree leaves shuffle files behind, containing each task's per-node histograms.
        with sweeping_shuffles(spark) if is_large else nullcontext():
            yield
        if is_large:
            release_shuffles(spark)
    finally:
        _has_reservation.reset(token)
        with _capacity_changed:
            _active_reservations.remove(row_count)
            _capacity_changed.notify_all()


def run_within_capacity(
    spark: SparkSession, row_count: int, jobs: Sequence[Callable[[], T]]
) -> list[T]:
    """Run jobs of ``row_count`` rows each, concurrently if all fit or else sequentially, and return their results."""
    if len(jobs) * row_count <= row_limit(spark):
        return run_concurrently(spark, jobs)
    results = []
    for job in jobs:
        results.append(job())
        release_shuffles(spark)
    return results


def row_limit(spark: SparkSession) -> int:
    """Estimate how many training rows the executors can cache."""
    memory_statuses = spark._jsc.sc().getExecutorMemoryStatus().values().iterator()
    memory_sizes = []
    while memory_statuses.hasNext():
        memory_sizes.append(memory_statuses.next()._1())
    # One entry is the driver, which only runs tasks in local mode.
    return median_high(memory_sizes) * max(len(memory_sizes) - 1, 1) // BYTES_PER_ROW
