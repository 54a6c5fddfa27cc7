"""Exploratory analysis reports that provide chart data for readings, weather and forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, try_divide, when

from meterflow.functions.numeric import total
from meterflow.operators.accuracy import join_forecasts_to_requests
from meterflow.operators.cleaning import (
    DEFAULT_CLEANING_RULES,
    CleaningRules,
    apply_cleaning_rules,
    history,
)
from meterflow.operators.folds import time_order
from meterflow.operators.histogram import compute_histogram
from meterflow.operators.ordering import top_n_rows
from meterflow.operators.resample import (
    DAY,
    HOUR,
    aggregate_by_bucket,
    bucket_start_to_date,
    by_time,
    resample_hourly_and_daily,
    means,
    resample,
    aggregate_by_site_bucket,
    with_empty_buckets,
)
from meterflow.schemas import SERIES_KEY
from meterflow.sources.tables import read_forecasts, read_table, read_tables


def preview_readings(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = 20,
    rules: CleaningRules = DEFAULT_CLEANING_RULES
) -> DataFrame:
    """Return the first ``count`` cleaned readings in time order, numbered from 0."""
    readings = apply_cleaning_rules(
        read_table(spark, data_dir, "meter_readings"), rules
    )
    return top_n_rows(readings, time_order("meter_reading"), count, "row_no")


def cutoff_histograms(
    spark: SparkSession, data_dir: str, *, rules: CleaningRules = DEFAULT_CLEANING_RULES
) -> DataFrame:
    """Compute histograms of the suspect meters' readings before and after the meters were fixed.

    This report justifies the false-zero rule: nearly all 'before' readings should fall in the lowest bin.
    """
    suspect_readings = read_table(spark, data_dir, "meter_readings").filter(
        rules.is_suspect_meter()
    )
    period = when(rules.is_before_fix(), "before").otherwise("after")
    return compute_histogram(
        suspect_readings.withColumn("period", period), "meter_reading", ["period"]
    )


def log_reading_histograms(
    spark: SparkSession, data_dir: str, *, rules: CleaningRules = DEFAULT_CLEANING_RULES
) -> DataFrame:
    """Compute a histogram of the training label, ln(1 + reading), for each meter type."""
    return compute_histogram(
        history(read_table(spark, data_dir, "meter_readings"), rules),
        "label",
        ["meter"],
    )


def outlier_impact(
    spark: SparkSession, data_dir: str, *, rules: CleaningRules = DEFAULT_CLEANING_RULES
) -> DataFrame:
    """Compute the daily mean reading for all buildings, the outlier building and the remaining buildings.

    This report justifies dropping the outlier building. A single scan covers both the 'raw' readings
    and the readings with false zeros filtered out ('window_removed').
    """
    flags = {
        "is_outlier": rules.is_outlier(),
        "in_window": rules.in_false_zero_window(),
    }
    readings = read_table(spark, data_dir, "meter_readings").withColumns(flags)
    stages = when(col("in_window"), lit(["raw"])).otherwise(
        lit(["raw", "window_removed"])
    )

    def mean_if(condition):
        return try_divide(
            F.sum(when(condition, col("total"))), F.sum(when(condition, col("n")))
        )

    daily_means = (
        aggregate_by_bucket(readings, "meter_reading", list(flags), DAY)
        .withColumn("stage", explode(stages))
        .groupBy("stage", "bucket")
        .agg(
            total("n").alias("n"),
            mean_if(lit(True)).alias("mean_all"),
            mean_if(col("is_outlier")).alias("mean_outlier"),
            mean_if(~col("is_outlier")).alias("mean_rest"),
        )
    )
    return bucket_start_to_date(
        by_time(with_empty_buckets(daily_means, ["stage"], DAY))
    )


def site_daily_means(
    spark: SparkSession, data_dir: str, *, rules: CleaningRules = DEFAULT_CLEANING_RULES
) -> DataFrame:
    """Compute the mean cleaned reading per site and day. Unregistered buildings are grouped under a null site id."""
    readings, buildings = read_tables(spark, data_dir, "meter_readings", "buildings")
    totals = aggregate_by_site_bucket(
        apply_cleaning_rules(readings, rules), buildings, [], DAY
    )
    return bucket_start_to_date(means(totals, ["site_id"], DAY, "mean_reading"))


def series_daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each meter's mean raw reading per day, from its first day to its last."""
    readings = read_table(spark, data_dir, "meter_readings")
    return bucket_start_to_date(
        resample(readings, "meter_reading", SERIES_KEY, DAY, "mean_reading")
    )


def hourly_meter_means(
    spark: SparkSession, data_dir: str, *, rules: CleaningRules = DEFAULT_CLEANING_RULES
) -> DataFrame:
    """Compute the mean cleaned reading per meter type and hour, across all buildings."""
    readings = apply_cleaning_rules(
        read_table(spark, data_dir, "meter_readings"), rules
    )
    hourly_means = resample(readings, "meter_reading", ["meter"], HOUR, "mean_reading")
    return hourly_means.withColumnRenamed("bucket_start", "hour_start")


def temperature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's hourly and daily mean observed air temperature over the forecast period."""
    weather = read_table(spark, data_dir, "weather_test")
    return resample_hourly_and_daily(
        weather, "air_temperature", ["site_id"], "mean_temperature"
    )


def forecast_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    forecast_file: str | None = None,
    rules: CleaningRules = DEFAULT_CLEANING_RULES
) -> DataFrame:
    """Compute the hourly and daily mean forecast for buildings whose meters reported false zeros.

    A model trained on those zeros shows a dip over the same months of later years.
    """
    requests = read_table(spark, data_dir, "forecast_requests").filter(
        rules.is_suspect_building()
    )
    suspect_forecasts = join_forecasts_to_requests(
        read_forecasts(spark, data_dir, forecast_file), requests
    )
    return resample_hourly_and_daily(
        suspect_forecasts, "meter_reading", [], "mean_forecast"
    )
