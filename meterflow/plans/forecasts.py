"""Forecast file validation, accuracy metrics and simple baseline forecasts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    create_map,
    desc,
    explode,
    expm1,
    lit,
    sqrt,
    var_pop,
    when,
)

from meterflow.functions.clock import month_of, hour_and_weekday_columns
from meterflow.functions.numeric import total
from meterflow.operators.accuracy import check_forecasts, join_forecasts_to_actuals
from meterflow.operators.cleaning import DEFAULT_CLEANING_RULES, CleaningRules, history
from meterflow.operators.features import HOLDOUT_START, is_validation
from meterflow.operators.mean_models import with_mean_label
from meterflow.operators.ordering import top_n_rows
from meterflow.schemas import SERIES_KEY
from meterflow.sources.folders import materialize
from meterflow.sources.tables import read_forecasts, read_table, read_tables


def validate_forecast_file(
    spark: SparkSession, data_dir: str, *, forecast_file: str | None = None
) -> DataFrame:
    """Check that the file has exactly one valid forecast per request, returning a one-row summary."""
    forecasts = read_forecasts(spark, data_dir, forecast_file)
    return check_forecasts(forecasts, read_table(spark, data_dir, "forecast_requests"))


def forecast_accuracy(
    spark: SparkSession, data_dir: str, *, forecast_file: str | None = None
) -> DataFrame:
    """Compute forecast RMSLE, log bias and RMSE against actual readings: overall, per meter type and per site."""
    buildings = read_table(spark, data_dir, "buildings")
    series_errors = _aggregate_series_errors(spark, data_dir, forecast_file).join(
        buildings, "building_id", "left"
    )
    scopes = create_map(
        lit("all"), lit(0), lit("meter"), "meter", lit("site"), "site_id"
    )
    return (
        series_errors.select("*", explode(scopes).alias("scope", "scope_id"))
        .groupBy("scope", "scope_id")
        .agg(
            F.sum("n").alias("n"),
            sqrt(F.sum("squared_log_error") / F.sum("n")).alias("rmsle"),
            (F.sum("log_error") / F.sum("n")).alias("log_bias"),
            sqrt(F.sum("squared_miss") / F.sum("n")).alias("rmse"),
        )
    )


def worst_forecast_series(
    spark: SparkSession,
    data_dir: str,
    *,
    forecast_file: str | None = None,
    count: int = 100
) -> DataFrame:
    """Return the meters with the largest total squared log error, to help prioritize forecast improvements."""
    series_errors = _aggregate_series_errors(spark, data_dir, forecast_file).select(
        *SERIES_KEY,
        "n",
        col("squared_log_error").alias("squared_error"),
        sqrt(col("squared_log_error") / col("n")).alias("rmsle"),
    )
    return top_n_rows(
        series_errors, [desc("squared_error"), *SERIES_KEY], count, "place", start=1
    )


def mean_profile_forecast(
    spark: SparkSession, data_dir: str, *, rules: CleaningRules = DEFAULT_CLEANING_RULES
) -> DataFrame:
    """Forecast each request from its meter's historical mean label for that hour of the week.

    If there is no matching history, ``basis`` falls back to the whole series, the meter type and then all readings.
    """
    readings, requests = read_tables(
        spark, data_dir, "meter_readings", "forecast_requests"
    )
    time_features = hour_and_weekday_columns(col("ts"))
    fallback_levels = {
        "profile": (*SERIES_KEY, "weekday", "hour"),
        "series": SERIES_KEY,
        "meter": ("meter",),
    }
    predictions = with_mean_label(
        requests.withColumns(time_features),
        history(readings, rules).withColumns(time_features),
        fallback_levels,
    )
    return predictions.select(
        "row_id", "basis", "n_history", expm1("mean_label").alias("meter_reading")
    )


def mean_model_holdout(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: CleaningRules = DEFAULT_CLEANING_RULES,
    holdout_start: datetime = HOLDOUT_START
) -> DataFrame:
    """Compute holdout RMSLE per meter type and month for a model that predicts each meter's training mean."""
    labeled_readings = history(read_table(spark, data_dir, "meter_readings"), rules)
    is_holdout = is_validation(holdout_start)
    # The prediction is constant per meter and month, so squared error can be derived from the label mean and variance.
    monthly_stats = (
        labeled_readings.filter(is_holdout)
        .groupBy(*SERIES_KEY, month_of(col("ts")).alias("month_start"))
        .agg(
            F.count("*").alias("n"),
            avg("label").alias("mean"),
            var_pop("label").alias("variance"),
        )
    )
    predictions = with_mean_label(
        materialize(monthly_stats),
        labeled_readings.filter(~is_holdout),
        {"series": SERIES_KEY, "meter": ("meter",)},
    )
    squared_error = col("n") * (
        col("variance") + (coalesce("mean_label", lit(0.0)) - col("mean")) ** 2
    )
    return predictions.groupBy("meter", "month_start").agg(
        F.sum("n").alias("n"),
        total(when(~col("basis").eqNullSafe("series"), col("n"))).alias("n_cold"),
        sqrt(F.sum(squared_error) / F.sum("n")).alias("rmsle"),
    )


def _aggregate_series_errors(
    spark: SparkSession, data_dir: str, forecast_file: str | None
) -> DataFrame:
    """Count the forecasts matched to an actual reading and sum their errors, per meter."""
    requests, late_readings = read_tables(
        spark, data_dir, "forecast_requests", "late_readings"
    )
    matched_forecasts = join_forecasts_to_actuals(
        read_forecasts(spark, data_dir, forecast_file), requests, late_readings
    )
    return matched_forecasts.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("n"),
        F.sum("log_error").alias("log_error"),
        F.sum(col("log_error") ** 2).alias("squared_log_error"),
        F.sum((col("forecast") - col("actual")) ** 2).alias("squared_miss"),
    )
