"""Equal-width histograms."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from meterflow.operators.joins import skew_join
from meterflow.sources.folders import materialize


def compute_histogram(
    df: DataFrame, value_col: str, keys: Sequence[str], num_bins: int = 10
) -> DataFrame:
    """Count each group's non-null values in equal-width bins between the group's minimum and maximum.

    Returns the keys, ``bin``, ``lo``, ``hi`` and ``n``, including empty bins. The last bin includes the
    maximum. If a group has one distinct value, its range is padded by 0.5 on each side. Keys must not be null.
    """
    values = df.filter(col(value_col).isNotNull()).select(
        *keys, col(value_col).alias("_value")
    )
    margin = when(F.min("_value") == F.max("_value"), 0.5).otherwise(0.0)
    ranges = materialize(
        values.groupBy(*keys).agg(
            (F.min("_value") - margin).alias("_min"),
            (F.max("_value") + margin).alias("_max"),
        )
    )
    low = col("_min")
    width = col("_max") - col("_min")

    bin_index = least(
        floor(try_divide(num_bins * (col("_value") - low), width)), lit(num_bins - 1)
    )
    counts = (
        skew_join(values, ranges, keys)
        .groupBy(*keys, bin_index.cast("int").alias("bin"))
        .count()
    )
    all_bins = ranges.withColumn("bin", explode(sequence(lit(0), lit(num_bins - 1))))
    return all_bins.join(counts, [*keys, "bin"], "left").select(
        *keys,
        "bin",
        (low + col("bin") * width / num_bins).alias("lo"),
        (low + (col("bin") + 1) * width / num_bins).alias("hi"),
        coalesce("count", lit(0)).alias("n"),
    )
