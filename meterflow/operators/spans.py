"""Find and merge intervals of consecutive hours (gaps and islands).

A *mask* is a bitmask whose low 24 bits represent the hours of one day, and ``bucket`` is the hour index
at which that day starts. A *span* is a row holding the inclusive hour index range ``first`` to ``last``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count_if,
    explode,
    expr,
    lag,
    lit,
    sequence,
    when,
)

from meterflow.operators.resample import DAY, with_bucket


def hour_mask(condition: Column) -> Column:
    """Aggregate a day's rows into a bitmask of the hours in which any row satisfies ``condition``."""
    return bit_or(when(condition, expr("shiftleft(1, hour(ts))")).otherwise(0))


def find_hour_spans(
    df: DataFrame, keys: Sequence[str], unless: Column | None = None
) -> DataFrame:
    """Return disjoint spans of the hours in which a group has data, excluding hours where any row matches ``unless``.

    Each task shuffles only one bitmask per group and day, regardless of the row count.
    """
    mask = hour_mask(lit(True))
    if unless is not None:
        mask = mask - hour_mask(unless)
    return mask_to_spans(
        with_bucket(df, DAY).groupBy(*keys, "bucket").agg(mask.alias("hours")),
        keys,
        "hours",
    )


def mask_to_spans(daily: DataFrame, keys: Sequence[str], mask_expr: str) -> DataFrame:
    """Convert each day's bitmask to spans. Spans never cross midnight; use ``merge_spans`` to merge adjacent ones."""
    span_starts = explode_hour_mask(daily, f"{mask_expr} & ~shiftleft({mask_expr}, 1)")
    # Adding 1 to the remaining bits flips their trailing ones and the zero that follows them.
    remaining_bits = expr(f"shiftright({mask_expr}, hour)")
    length = bit_count(remaining_bits.bitwiseXOR(remaining_bits + 1)) - 1
    first_hour = col("bucket") + col("hour")
    return span_starts.select(
        *keys, first_hour.alias("first"), (first_hour + length - 1).alias("last")
    )


def explode_hour_mask(daily: DataFrame, mask_expr: str) -> DataFrame:
    """Explode each day into one row per ``hour`` whose bit is set in the SQL expression ``mask_expr``."""
    hourly = daily.filter(f"({mask_expr}) != 0").withColumn(
        "hour", explode(sequence(lit(0), lit(DAY - 1)))
    )
    return hourly.filter(f"bit_get({mask_expr}, hour) = 1")


def span_hours() -> Column:
    return col("last") - col("first") + 1


def with_gap_before(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``gap``, the number of hours between a span and the previous one in its group, or null for the first span."""
    return spans.withColumn(
        "gap", col("first") - lag("last").over(_span_window(keys)) - 1
    )


def merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge adjacent spans within each group into maximal spans."""
    with_run_id = with_gap_before(spans, keys).withColumn(
        "_run", count_if(col("gap") > 0).over(_span_window(keys))
    )
    return (
        with_run_id.groupBy(*keys, "_run")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .drop("_run")
    )


def _span_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("first")
