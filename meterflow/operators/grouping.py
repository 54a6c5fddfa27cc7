"""Aggregate by key, scaling the number of partitions with the input to keep task size bounded."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from meterflow.operators.joins import find_hot_keys, sample_keys

TASK_ROWS = 500_000

Transform = Callable[[DataFrame], DataFrame]


def task_count(
    spark: SparkSession, row_count: int, task_rows: int | None = None
) -> int:
    """Return the smallest multiple of the core count that keeps tasks within ``task_rows`` (default ``TASK_ROWS``)."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(math.ceil(row_count / (task_rows or TASK_ROWS) / cores), 1)


def aggregate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    reduce: Transform,
    expand: Transform | None = None,
) -> DataFrame:
    """Apply ``reduce``, a transform that starts with an aggregation and processes each key independently.

    Spark runs a partial aggregation before the shuffle. If a file split has few rows per group, this saves nothing
    and holds the whole split in memory. So only small tables and hot keys use it; other rows are repartitioned first.
    ``expand`` is an optional step that fans out the aggregated rows and needs each key's rows in one partition.
    ``df`` is scanned several times, so it should be materialized.
    """

    def aggregate_before_shuffle(subset):
        return expand(reduce(subset).repartition(*keys)) if expand else reduce(subset)

    row_count = df.count()
    if row_count <= TASK_ROWS:
        return aggregate_before_shuffle(df)
    num_partitions = task_count(df.sparkSession, row_count)
    hot_keys = find_hot_keys(sample_keys(df), keys, num_partitions)
    is_hot = xxhash64(*keys).isin(list(hot_keys))
    reduced = reduce(
        (df.filter(~is_hot) if hot_keys else df).repartition(num_partitions, *keys)
    )
    non_skewed = expand(reduced) if expand else reduced
    return (
        non_skewed.union(aggregate_before_shuffle(df.filter(is_hot)))
        if hot_keys
        else non_skewed
    )
