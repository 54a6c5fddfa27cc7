"""Streaming aggregation of weather observations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from meterflow.operators.weather import SITE_DAY_KEY, mean_measures, with_site_day
from meterflow.sources.folders import resolve_output_folder
from meterflow.sources.merge_table import MergeTable, Partitioning
from meterflow.sources.tables import table_path
from meterflow.streaming.runner import (
    Pace,
    checkpoint_path,
    follow_table,
    run_aggregate,
)


def stream_weather_day_means(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = Pace()
) -> DataFrame:
    """Incrementally update ``weather_day_means``, the means per site and day of year used for imputation.

    Groups span all years, so none is ever final. No watermark is needed: state is bounded at 366 groups per site.
    """
    folder = resolve_output_folder(spark, output_dir, "stream_weather_day_means")
    observations_df = with_site_day(follow_table(spark, data_dir, "weather_test", pace))
    daily_means_df = observations_df.groupBy(*SITE_DAY_KEY).agg(
        count("*").alias("n_rows"), *mean_measures()
    )
    table = MergeTable(
        spark,
        table_path(folder, "weather_day_means"),
        daily_means_df.schema,
        Partitioning.by_value("month"),
    )
    run_aggregate(
        daily_means_df,
        SITE_DAY_KEY,
        table,
        checkpoint_path(folder, "weather_day_means"),
        pace,
    )
    return table.read()
