"""Row numbering, ranking and top-N selection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    desc,
    monotonically_increasing_id,
    row_number,
    shiftright,
    struct,
)

from meterflow.operators.joins import skew_join
from meterflow.operators.reshape import TIE_BREAKER, with_tie_breaker
from meterflow.sources.folders import materialize
from meterflow.sources.records import from_records

# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
_ROW_BITS = 33


def top_n_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    n: int,
    output_col: str,
    start: int = 0,
) -> DataFrame:
    """Return the top ``n`` rows, numbered from ``start``. Each task emits only its local top ``n``."""
    position = row_number().over(Window.orderBy(*order_by)) + (start - 1)
    return df.orderBy(*order_by).limit(n).select(position.alias(output_col), "*")


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    in_file_order: bool = False,
) -> tuple[DataFrame, int]:
    """Assign global 0-based row numbers in the given order. Return the numbered DataFrame and its row count.

    An unpartitioned ``row_number`` would run in a single task. Instead, each range partition is numbered
    independently and offset by the sizes of the preceding partitions. Spark resamples the range boundaries
    on every action, so the sorted rows are materialized before they are counted.
    """
    sorted_df = materialize(
        with_tie_breaker(df, in_file_order)
        .repartitionByRange(*order_by, TIE_BREAKER)
        .sortWithinPartitions(*order_by)
        .select(*df.columns, monotonically_increasing_id().alias("_id"))
    ).withColumn("_range", shiftright("_id", _ROW_BITS))

    offsets, row_count = [], 0
    for partition_id, partition_size in sorted(
        sorted_df.groupBy("_range").count().collect()
    ):
        offsets.append(
            {"_range": partition_id, "_shift": row_count - (partition_id << _ROW_BITS)}
        )
        row_count += partition_size
    offsets_df = broadcast(
        from_records(df.sparkSession, offsets, "_range bigint, _shift bigint")
    )
    position = col("_id") + col("_shift")
    return (
        sorted_df.join(offsets_df, "_range").select(
            position.alias(output_col), *df.columns
        ),
        row_count,
    )


def rank_within_group(
    df: DataFrame, keys: Sequence[str], value_col: str, ties: Sequence[str]
) -> DataFrame:
    """Add the 1-based descending rank (``place``), size (``n_peers``) and exact median (``peer_median``) per group.

    Null keys are grouped like any other value. A window would put a whole group in one task, so ranks are derived
    from a single global row numbering, ordered by group and value.
    """
    numbered, _ = number_rows(
        materialize(df),
        [*keys, desc(value_col), *ties],
        "_position",
        in_file_order=True,
    )
    keyed = numbered.withColumn("_group", struct(*keys))
    group_stats = keyed.groupBy("_group").agg(
        F.min("_position").alias("_first"), count("*").alias("n_peers")
    )
    rank = (col("_position") - col("_first") + 1).alias("place")
    with_group_stats = skew_join(
        keyed, materialize(group_stats), ["_group"], in_file_order=True
    )
    ranked = materialize(
        with_group_stats.select(*df.columns, "_first", "n_peers", rank)
    )

    median_rows = ranked.filter(F.abs(2 * col("place") - col("n_peers") - 1) <= 1)
    medians = median_rows.groupBy("_first").agg(avg(value_col).alias("peer_median"))
    return skew_join(ranked, medians, ["_first"], in_file_order=True).drop("_first")
