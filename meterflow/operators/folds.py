"""Assign rows to cross-validation folds."""

from bisect import bisect_right
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from meterflow.functions.clock import day_of
from meterflow.operators.ordering import number_rows
from meterflow.operators.reshape import repartition_by_keys
from meterflow.sources.folders import materialize

FOLDS = 3
SHUFFLE_SEED = 2010
# Maximum number of duplicates of one row that a single task expands.
COPIES_PER_TASK = 100_000


@dataclass(frozen=True)
class FoldConfig:
    """Number of folds and optional shuffle seed.

    Ensemble folds are contiguous in time unless a seed is set. Cross-validation always shuffles, using
    ``SHUFFLE_SEED`` by default.
    """

    folds: int = FOLDS
    fold_seed: int | None = None

    def __post_init__(self) -> None:
        if self.folds < 2:
            raise ValueError("validation needs at least two folds")


def time_order(value: str) -> list[Column]:
    """Return the sort order for readings: timestamp, series key, then ``value``, with nulls last."""
    return [asc_nulls_last(name) for name in ("ts", "building_id", "meter", value)]


def assign_contiguous_folds(
    df: DataFrame,
    order: Sequence[Column | str],
    folds: int = FOLDS,
    in_file_order: bool = False,
) -> tuple[DataFrame, list[int]]:
    """Split ordered rows into contiguous folds. Return the rows with ``row_no`` and ``fold``, and the fold sizes.

    If the row count does not divide evenly, the first folds each get one extra row.
    """
    numbered, count = number_rows(df, order, "row_no", in_file_order)
    sizes = _fold_sizes(count, folds)
    return (
        numbered.withColumn("fold", _fold_index(col("row_no"), accumulate(sizes[:-1]))),
        sizes,
    )


def assign_time_folds(
    df: DataFrame, order: Sequence[Column | str], folds: int = FOLDS
) -> tuple[DataFrame, list[int]]:
    """Like ``assign_contiguous_folds``, but materialize the input and omit ``row_no``. ``order`` must start with ``ts``.

    Daily row counts identify the days that contain a fold boundary. Only those days are sorted; all other
    rows are assigned by date, without a shuffle. Each fold must get at least one row.
    """
    materialized = materialize(df)
    day = day_of(col("ts"))
    day_counts = dict(sorted(materialized.groupBy(day).count().collect()))
    sizes = _fold_sizes(sum(day_counts.values()), folds)
    if not all(sizes):
        raise ValueError(
            f"{folds} folds need at least {folds} rows, but there are {sum(sizes)}"
        )

    boundaries = list(accumulate(sizes[:-1]))
    days = list(day_counts)
    day_ends = list(accumulate(day_counts.values()))
    boundary_days = [days[bisect_right(day_ends, boundary)] for boundary in boundaries]
    boundary_offsets = [
        boundary
        - sum(
            count
            for date, count in day_counts.items()
            if date < boundary_day and date not in boundary_days
        )
        for boundary, boundary_day in zip(boundaries, boundary_days)
    ]
    by_date = materialized.filter(~day.isin(boundary_days)).withColumn(
        "fold", _fold_index(day, boundary_days)
    )
    numbered, _ = number_rows(
        materialized.filter(day.isin(boundary_days)),
        order,
        "row_no",
        in_file_order=True,
    )
    by_position = numbered.withColumn(
        "fold", _fold_index(col("row_no"), boundary_offsets)
    )
    return by_date.unionByName(by_position.drop("row_no")), sizes


def assign_shuffled_folds(
    df: DataFrame, keys: Sequence[str], folds: int = FOLDS, seed: int = SHUFFLE_SEED
) -> DataFrame:
    """Add a pseudo-random ``fold`` that is independent of partitioning and row order.

    The fold is derived from a hash of the keys. Duplicate rows are assigned round-robin starting from that fold,
    so heavily duplicated rows cannot skew the fold sizes.
    """
    counts = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    chunk_starts = sequence(lit(0), col("_copies") - 1, lit(COPIES_PER_TASK))
    chunks = counts.withColumn("_first", explode(chunk_starts))
    is_skewed = col("_copies") > COPIES_PER_TASK
    rebalanced = chunks.filter(~is_skewed).union(
        repartition_by_keys(chunks.filter(is_skewed), [*keys, "_first"])
    )

    copy_indices = sequence(
        "_first", least(col("_first") + COPIES_PER_TASK, "_copies") - 1
    )
    fold = (pmod(xxhash64(lit(seed), *keys), lit(folds)) + col("_copy")) % folds
    return rebalanced.withColumn("_copy", explode(copy_indices)).select(
        *df.columns, fold.cast("int").alias("fold")
    )


def _fold_sizes(count: int, folds: int) -> list[int]:
    return [count // folds + (fold < count % folds) for fold in range(folds)]


def _fold_index(position: Column, boundaries: Iterable) -> Column:
    return sum(((position >= boundary).cast("int") for boundary in boundaries), lit(0))
