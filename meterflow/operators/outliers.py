"""Outlier detection for buildings and meters with unusually high readings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    lit,
    row_number,
    stddev_pop,
    try_divide,
    when,
)

from meterflow.schemas import SERIES_KEY
from meterflow.sources.folders import materialize


def find_top_consumers(readings: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` buildings by mean reading per meter type, and the type's mean with and without each."""
    non_null_readings = readings.filter(col("meter_reading").isNotNull())
    series_stats = non_null_readings.groupBy(*SERIES_KEY).agg(
        count("*").alias("n"), F.sum("meter_reading").alias("total")
    )
    series_stats = materialize(series_stats).withColumn(
        "mean_reading", col("total") / col("n")
    )

    # Spark applies the top-N limit per meter type within each task before shuffling for this window.
    rank_window = Window.partitionBy("meter").orderBy(
        desc("mean_reading"), "building_id"
    )
    top_consumers = series_stats.withColumn(
        "place", row_number().over(rank_window)
    ).filter(col("place") <= n)
    remaining = series_stats.join(top_consumers, list(SERIES_KEY), "left_anti").groupBy(
        "meter"
    )
    remaining = remaining.agg(F.sum("n").alias("n"), F.sum("total").alias("total"))

    # Sum the other buildings directly: subtracting a huge one from the total would cause catastrophic cancellation.
    window = Window.partitionBy("meter").orderBy("place")
    frames = window.rowsBetween(Window.unboundedPreceding, -1), window.rowsBetween(
        1, Window.unboundedFollowing
    )
    leave_one_out = {
        name: sum(coalesce(F.sum(name).over(frame), lit(0)) for frame in frames)
        for name in ("n", "total")
    }
    return (
        top_consumers.unionByName(remaining, allowMissingColumns=True)
        .select(
            "meter",
            "place",
            "building_id",
            "n",
            "mean_reading",
            (
                (leave_one_out["total"] + col("total"))
                / (leave_one_out["n"] + col("n"))
            ).alias("mean_all"),
            try_divide(leave_one_out["total"], leave_one_out["n"]).alias(
                "mean_without"
            ),
        )
        .filter(col("place").isNotNull())
    )


def trim_high_outliers(
    df: DataFrame, value_col: str, num_stddevs: float = 3.0
) -> DataFrame:
    """Flag rows more than ``num_stddevs`` standard deviations above the mean, using iterative sigma clipping.

    Adds ``removed_in``, the 1-based iteration that excluded the row, or null. Each iteration retains all values
    up to a threshold, so it needs just one filtered aggregation and only the thresholds are stored.
    """
    df = materialize(df)
    thresholds, inliers = [], df
    while True:
        mean, stddev, min_value, max_value = inliers.agg(
            avg(value_col), stddev_pop(value_col), F.min(value_col), F.max(value_col)
        ).first()
        if min_value == max_value or max_value <= mean + num_stddevs * stddev:
            break
        thresholds.append(mean + num_stddevs * stddev)
        inliers = df.filter(col(value_col) <= thresholds[-1])

    iteration_exprs = [
        when(col(value_col) > threshold, i)
        for i, threshold in enumerate(thresholds, start=1)
    ]
    return df.withColumn(
        "removed_in", coalesce(*iteration_exprs, lit(None).cast("int"))
    )
