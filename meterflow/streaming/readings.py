"""Streaming jobs for meter readings.

These jobs use no watermark, because late readings must never be dropped. State that grows over time is
therefore kept in the output table, and Spark's state store holds only one row per meter.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, try_divide, when

from meterflow.functions.clock import hours_between
from meterflow.operators.cleaning import (
    DEFAULT_CLEANING_RULES,
    CleaningRules,
    apply_cleaning_rules,
)
from meterflow.operators.features import (
    Surroundings,
    select_building_predictors,
    training_weather,
)
from meterflow.operators.resample import HOUR, by_time, aggregate_by_site_bucket
from meterflow.operators.weather import EXPECTED_SITES
from meterflow.schemas import SERIES_KEY
from meterflow.sources.folders import resolve_output_folder, scratch_scope
from meterflow.sources.merge_table import MergeTable, Partitioning
from meterflow.sources.tables import read_table, read_tables, table_path
from meterflow.streaming.runner import (
    AppendTable,
    Pace,
    checkpoint_path,
    follow_table,
    run,
    run_aggregate,
)

_TRAINING_ROWS_SCHEMA = (
    "building_id bigint, meter int, ts timestamp_ntz, site_id bigint, primary_use string, square_feet double, "
    "air_temperature double, cloud_coverage double, dew_temperature double, precip_depth_1_hr double, "
    "hour int, weekday int, label double"
)
_HOURLY_MEANS_SCHEMA = "site_id bigint, meter int, hour_start timestamp_ntz, n bigint, total double, mean_reading double"


@scratch_scope()
def stream_training_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = Pace(),
    rules: CleaningRules = DEFAULT_CLEANING_RULES,
    sites: Sequence[int] = EXPECTED_SITES,
) -> DataFrame:
    """Clean incoming readings and append them, with their features and label, to ``training_rows``.

    ``primary_use`` remains a string, because its encoding can only be fitted after the training set is selected.
    """
    folder = resolve_output_folder(spark, output_dir, "stream_training_rows")
    buildings_df, weather_df = read_tables(
        spark, data_dir, "buildings", "weather_train"
    )
    feature_lookups = Surroundings(
        select_building_predictors(buildings_df),
        training_weather(weather_df, sites, for_stream=True),
    )
    table = AppendTable(
        spark, table_path(folder, "training_rows"), _TRAINING_ROWS_SCHEMA
    )

    def write_batch(batch_df, batch_id):
        table.append(
            batch_id,
            feature_lookups.during(batch_df).training_rows(
                batch_df, in_file_order=True
            ),
        )

    stream_df = apply_cleaning_rules(
        follow_table(spark, data_dir, "meter_readings", pace), rules
    )
    run(stream_df, write_batch, checkpoint_path(folder, "training_rows"), pace)
    return table.read()


def stream_site_hourly_means(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = Pace(),
    partition_by: str | None = None,
    rules: CleaningRules = DEFAULT_CLEANING_RULES,
) -> DataFrame:
    """Incrementally update ``site_hourly_means`` with the mean cleaned reading per site, meter type and hour.

    The table stores each hour's count and sum alongside its mean, so late readings can be added to the totals.
    """
    folder = resolve_output_folder(spark, output_dir, "stream_site_hourly_means")
    buildings_df = read_table(spark, data_dir, "buildings")
    path = table_path(folder, "site_hourly_means")
    table = MergeTable.by_time(
        spark, path, _HOURLY_MEANS_SCHEMA, "hour_start", partition_by
    )

    def merge_totals(existing_df, new_df):
        hourly_groups = (
            existing_df.drop("mean_reading")
            .unionByName(new_df)
            .groupBy("site_id", "meter", "hour_start")
        )
        totals_df = hourly_groups.agg(
            F.sum("n").alias("n"), F.sum("total").alias("total")
        )
        return totals_df.withColumn("mean_reading", try_divide("total", "n"))

    def write_batch(batch_df, batch_id):
        totals_df = aggregate_by_site_bucket(batch_df, buildings_df, ["meter"], HOUR)
        table.merge(batch_id, by_time(totals_df, "hour_start"), merge_totals)

    stream_df = apply_cleaning_rules(
        follow_table(spark, data_dir, "meter_readings", pace), rules
    )
    run(stream_df, write_batch, checkpoint_path(folder, "site_hourly_means"), pace)
    return table.read().drop("total")


def stream_stuck_meters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = Pace(),
    stuck_hours: int = 24,
) -> DataFrame:
    """Track in ``meter_status`` how long each meter has reported only zeros, flagging it at ``stuck_hours``.

    The state is just three timestamps per meter, none of which depends on arrival order.
    """
    folder = resolve_output_folder(spark, output_dir, "stream_stuck_meters")
    readings_df = follow_table(spark, data_dir, "meter_readings", pace).filter(
        col("meter_reading").isNotNull()
    )
    status_df = (
        readings_df.groupBy(*SERIES_KEY)
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.max(when(col("meter_reading") != 0, col("ts"))).alias("last_nonzero_ts"),
        )
        .withColumn(
            "zero_hours",
            hours_between(coalesce("last_nonzero_ts", "first_ts"), col("last_ts")),
        )
        .withColumn("is_stuck", col("zero_hours") >= stuck_hours)
        .drop("first_ts")
    )
    table = MergeTable(
        spark,
        table_path(folder, "meter_status"),
        status_df.schema,
        Partitioning.by_block("building_id"),
    )
    run_aggregate(
        status_df, SERIES_KEY, table, checkpoint_path(folder, "meter_status"), pace
    )
    return table.read()
