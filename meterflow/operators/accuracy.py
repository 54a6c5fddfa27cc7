"""Validate forecasts against their requests and compare them with actual readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, greatest, lit, when

from meterflow.functions.numeric import clip_at_zero, log_error, total
from meterflow.operators.deliveries import winners
from meterflow.operators.joins import skew_join
from meterflow.schemas import READING_KEY

_VIOLATION_COLUMNS = ("n_missing", "n_unknown", "n_repeated", "n_null", "n_negative")


def join_forecasts_to_requests(forecasts: DataFrame, requests: DataFrame) -> DataFrame:
    """Add the request's series key and timestamp to each forecast. Unmatched forecasts are dropped."""
    return skew_join(forecasts, requests, ["row_id"], "inner")


def join_forecasts_to_actuals(
    forecasts: DataFrame, requests: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Join non-null forecasts, clipped at 0, to deduplicated deliveries, keeping only non-negative actuals.

    Returns the reading key, ``forecast``, ``actual``, ``log_error``, and the remaining forecast columns.
    """
    actuals = winners(deliveries).select(
        *READING_KEY, col("meter_reading").alias("actual")
    )
    requests_with_actuals = skew_join(
        requests, actuals.filter(is_valid_actual()), READING_KEY, "inner"
    )
    non_null_forecasts = forecasts.filter(col("meter_reading").isNotNull())
    return skew_join(
        non_null_forecasts, requests_with_actuals, ["row_id"], "inner"
    ).select(
        *non_null_forecasts.drop("meter_reading").columns,
        *READING_KEY,
        clip_at_zero(col("meter_reading")).alias("forecast"),
        "actual",
        log_error(col("meter_reading"), col("actual")).alias("log_error"),
    )


def is_valid_actual() -> Column:
    return col("actual") >= 0


def check_forecasts(forecasts: DataFrame, requests: DataFrame) -> DataFrame:
    """Return a one-row summary counting missing, unknown, duplicate, null and negative forecasts."""
    request_ids = requests.select("row_id", lit(True).alias("is_request"))
    combined = forecasts.withColumn("is_request", lit(False)).unionByName(
        request_ids, allowMissingColumns=True
    )
    counts_by_id = combined.groupBy("row_id").agg(
        count_if("is_request").alias("asked"),
        count_if(~col("is_request")).alias("answers"),
        count("meter_reading").alias("values"),
        count_if(col("meter_reading") < 0).alias("negatives"),
    )
    summary = counts_by_id.agg(
        total("answers").alias("n_rows"),
        total("asked").alias("n_expected"),
        (total("answers") == total("asked")).alias("count_matches"),
        total(when(col("answers") == 0, col("asked"))).alias("n_missing"),
        total(when(col("asked") == 0, col("answers"))).alias("n_unknown"),
        total(when(col("answers") > 1, col("answers") - 1)).alias("n_repeated"),
        total(col("answers") - col("values")).alias("n_null"),
        total("negatives").alias("n_negative"),
    )
    return summary.withColumn("is_complete", greatest(*_VIOLATION_COLUMNS) == 0)
