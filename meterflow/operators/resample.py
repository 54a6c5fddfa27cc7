"""Resample time series to hourly or daily means, including empty buckets.

Rows are first aggregated to *totals*: a count ``n`` and a sum ``total`` per group and ``bucket``, the hour
index at which the hour or day starts. Totals are additive, so they roll up to coarser groups and grains
without a second scan. The number of totals per group is bounded by its time range, regardless of its row count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from meterflow.functions.clock import hours_since_epoch, hour_start
from meterflow.operators.joins import aggregate_by_building_attribute
from meterflow.operators.reshape import repartition_by_keys, union_with_source

HOUR = 1
DAY = 24


def aggregate_by_bucket(
    df: DataFrame, value_col: str, keys: Sequence[str], grain: int
) -> DataFrame:
    """Count and sum the non-null values per group and bucket of ``grain`` hours."""
    grouped = with_bucket(df, grain).groupBy(*keys, "bucket")
    return grouped.agg(count(value_col).alias("n"), F.sum(value_col).alias("total"))


def aggregate_by_site_bucket(
    readings: DataFrame, buildings: DataFrame, keys: Sequence[str], grain: int
) -> DataFrame:
    """Count and sum readings per ``site_id``, ``keys`` and bucket, as in ``aggregate_by_bucket``."""
    aggregations = {"n": count("meter_reading"), "total": F.sum("meter_reading")}
    return aggregate_by_building_attribute(
        "site_id",
        with_bucket(readings, grain),
        buildings,
        [*keys, "bucket"],
        aggregations,
    )


def with_empty_buckets(
    buckets: DataFrame,
    keys: Sequence[str],
    grain: Column | int,
    covering: tuple[int, int] | None = None,
) -> DataFrame:
    """Fill the gaps between each group's first and last bucket, setting ``n`` to 0 and other values to null.

    If ``covering`` is given as (first, last) hour indexes, extend every group to cover that range.
    """
    step = lit(grain).cast("bigint")
    window = Window.partitionBy(*keys).orderBy("bucket")
    start = end = col("bucket")
    if covering:
        first_bucket, last_bucket = (
            _floor_to_grain(lit(hour), grain) for hour in covering
        )
        start = when(
            lag("bucket").over(window).isNull(), least(start, first_bucket)
        ).otherwise(start)
        end = greatest(end, last_bucket)
    bucket_range = sequence(
        start, coalesce(lead("bucket").over(window) - step, end), step
    )

    value_cols = [name for name in buckets.columns if name not in (*keys, "bucket")]
    fill_exprs = [
        f"if(_at = bucket, {name}, {0 if name == 'n' else 'null'}) AS {name}"
        for name in value_cols
    ]
    exploded = (
        repartition_by_keys(buckets, keys)
        .withColumn("_stretch", bucket_range)
        .withColumn("_at", explode("_stretch"))
    )
    return exploded.selectExpr(*keys, "_at AS bucket", *fill_exprs)


def means(
    totals: DataFrame, keys: Sequence[str], grain: Column | int, output_col: str
) -> DataFrame:
    """Convert totals to a gap-free time series of ``bucket_start``, ``n`` and the mean in ``output_col``."""
    bucket_means = totals.select(
        *keys, "bucket", "n", try_divide("total", "n").alias(output_col)
    )
    return by_time(with_empty_buckets(bucket_means, keys, grain))


def resample(
    df: DataFrame, value_col: str, keys: Sequence[str], grain: int, output_col: str
) -> DataFrame:
    return means(
        aggregate_by_bucket(df, value_col, keys, grain), keys, grain, output_col
    )


def resample_hourly_and_daily(
    df: DataFrame, value_col: str, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Resample to hourly and daily means in one scan. The ``grain`` column is 'hour' or 'day'."""
    hourly = aggregate_by_bucket(df, value_col, keys, HOUR)
    daily = hourly.groupBy(*keys, _floor_to_grain(col("bucket"), DAY).alias("bucket"))
    totals = union_with_source(
        {
            "hour": hourly,
            "day": daily.agg(F.sum("n").alias("n"), F.sum("total").alias("total")),
        },
        "grain",
    )
    return means(
        totals,
        [*keys, "grain"],
        when(col("grain") == "day", DAY).otherwise(HOUR),
        output_col,
    )


def by_time(buckets: DataFrame, output_col: str = "bucket_start") -> DataFrame:
    """Replace the ``bucket`` hour index with its start timestamp, named ``output_col``."""
    return buckets.withColumn("bucket", hour_start(col("bucket"))).withColumnRenamed(
        "bucket", output_col
    )


def bucket_start_to_date(daily: DataFrame) -> DataFrame:
    """Replace ``bucket_start`` in a daily series with a ``day`` date column."""
    return daily.withColumnRenamed("bucket_start", "day").withColumn(
        "day", col("day").cast("date")
    )


def with_bucket(df: DataFrame, grain: int) -> DataFrame:
    return df.withColumn("bucket", _floor_to_grain(hours_since_epoch(col("ts")), grain))


def _floor_to_grain(hour: Column, grain: Column | int) -> Column:
    return floor(hour / grain) * grain
