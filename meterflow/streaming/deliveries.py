"""Streaming jobs for late-arriving and corrected readings.

A correction or duplicate can arrive months after the original message. The state needed to detect it is
stored in tables partitioned by event time, and each micro-batch reads only the partitions it affects.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, log1p, sqrt, var_pop, when

from meterflow.functions.clock import day_of
from meterflow.functions.numeric import clip_at_zero, total
from meterflow.operators.accuracy import join_forecasts_to_requests
from meterflow.operators.deliveries import winners
from meterflow.operators.joins import skew_join, upsert_by, prune_to_matching_days
from meterflow.schemas import READING_KEY, SCHEMAS
from meterflow.session import cached
from meterflow.sources.folders import materialize, resolve_output_folder, scratch_scope
from meterflow.sources.merge_table import MergeTable
from meterflow.sources.tables import read_tables, table_path
from meterflow.streaming.runner import Pace, checkpoint_path, follow_table, run

_DELIVERY_SCHEMA = (
    "building_id bigint, meter int, ts timestamp_ntz, meter_reading double, "
    "delivery_id bigint, received_at timestamp_ntz"
)
_LATEST_READINGS_SCHEMA = f"{_DELIVERY_SCHEMA}, n_deliveries bigint"
_READING_ERRORS_SCHEMA = f"{_DELIVERY_SCHEMA}, n bigint, squared_error double"
_DAILY_ERRORS_SCHEMA = "meter int, day date, n bigint, rmsle double"


def stream_latest_readings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = Pace(),
    partition_by: str | None = None,
) -> DataFrame:
    """Upsert the latest delivery and the delivery count for each series and timestamp into ``latest_readings``.

    All distinct messages are stored in ``deliveries``, so duplicates are counted only once.
    """
    folder = resolve_output_folder(spark, output_dir, "stream_latest_readings")
    deliveries_table = MergeTable.by_time(
        spark,
        table_path(folder, "deliveries"),
        SCHEMAS["late_readings"],
        "ts",
        partition_by,
    )
    latest_table = MergeTable.by_time(
        spark,
        table_path(folder, "latest_readings"),
        _LATEST_READINGS_SCHEMA,
        "ts",
        partition_by,
    )

    def write_batch(batch_df, batch_id):
        deliveries_table.merge(
            batch_id,
            batch_df,
            lambda existing_df, new_df: existing_df.unionByName(new_df).distinct(),
        )
        batch_keys_df = batch_df.select(*READING_KEY).distinct()
        candidates_df = skew_join(
            deliveries_table.read(touched_by=batch_df),
            batch_keys_df,
            READING_KEY,
            "left_semi",
        )
        latest_table.merge(
            batch_id,
            winners(candidates_df, count("*").alias("n_deliveries")),
            upsert_by(READING_KEY),
        )

    stream_df = follow_table(spark, data_dir, "late_readings", pace)
    run(stream_df, write_batch, checkpoint_path(folder, "latest_readings"), pace)
    return latest_table.read()


@scratch_scope()
def stream_forecast_error(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = Pace(),
    partition_by: str | None = None,
) -> DataFrame:
    """Upsert the forecast RMSLE per meter type and day into ``daily_errors`` as actual readings arrive.

    ``reading_errors`` stores the error against the latest delivery for each forecast series and timestamp. A
    correction replaces its row there, and the daily aggregate is recomputed rather than updated incrementally.
    """
    folder = resolve_output_folder(spark, output_dir, "stream_forecast_error")
    forecast_stats_df = materialize(
        _compute_log_forecast_stats(
            *read_tables(spark, data_dir, "prior_forecasts", "forecast_requests")
        )
    )
    reading_errors_table = MergeTable.by_time(
        spark,
        table_path(folder, "reading_errors"),
        _READING_ERRORS_SCHEMA,
        "ts",
        partition_by,
    )
    daily_errors_table = MergeTable.by_time(
        spark, table_path(folder, "daily_errors"), _DAILY_ERRORS_SCHEMA, "day", "month"
    )

    def write_batch(batch_df, batch_id):
        with cached(
            _errors(
                winners(batch_df), prune_to_matching_days(forecast_stats_df, batch_df)
            )
        ) as errors_df:
            reading_errors_table.merge(
                batch_id,
                errors_df,
                lambda existing_df, new_df: winners(existing_df.unionByName(new_df)),
            )
            daily_errors_table.merge(
                batch_id,
                _compute_daily_rmsle(reading_errors_table.read(touched_by=errors_df)),
                upsert_by(["meter", "day"]),
            )

    stream_df = follow_table(spark, data_dir, "late_readings", pace)
    run(stream_df, write_batch, checkpoint_path(folder, "daily_errors"), pace)
    # A day whose actuals were all invalidated by corrections remains in the table with n = 0, so filter it out.
    return daily_errors_table.read().filter(col("n") > 0)


def _compute_log_forecast_stats(
    forecasts_df: DataFrame, requests_df: DataFrame
) -> DataFrame:
    """Compute the count, mean and variance of all log forecasts for each series and timestamp."""
    joined_df = join_forecasts_to_requests(
        forecasts_df.filter(col("meter_reading").isNotNull()), requests_df
    )
    log_forecast = log1p(clip_at_zero(col("meter_reading")))
    return joined_df.groupBy(*READING_KEY).agg(
        count("*").alias("n"),
        avg(log_forecast).alias("mean"),
        var_pop(log_forecast).alias("variance"),
    )


def _errors(actuals_df: DataFrame, forecast_stats_df: DataFrame) -> DataFrame:
    """Add ``n`` and total ``squared_error`` to deliveries with forecasts; both null for null or negative readings."""
    pair_count = when(col("meter_reading") >= 0, col("n"))
    squared_error = pair_count * (
        col("variance") + (col("mean") - log1p("meter_reading")) ** 2
    )
    joined_df = actuals_df.join(forecast_stats_df, list(READING_KEY))
    return joined_df.select(
        *actuals_df.columns, pair_count.alias("n"), squared_error.alias("squared_error")
    )


def _compute_daily_rmsle(errors_df: DataFrame) -> DataFrame:
    daily_groups = errors_df.groupBy("meter", day_of(col("ts")).alias("day"))
    return daily_groups.agg(
        total("n").alias("n"), sqrt(F.sum("squared_error") / F.sum("n")).alias("rmsle")
    )
