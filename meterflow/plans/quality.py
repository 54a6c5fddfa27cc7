"""Data quality checks for the input tables: value ranges, types, key uniqueness, join coverage and cleaning rules."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from meterflow.functions.numeric import total
from meterflow.operators.cleaning import DEFAULT_CLEANING_RULES, CleaningRules, history
from meterflow.operators.grouping import aggregate_by_key
from meterflow.operators.joins import aggregate_by_building_attribute
from meterflow.operators.narrowing import plan_downcasts, compute_numeric_ranges
from meterflow.operators.reshape import union_with_source
from meterflow.schemas import READING_KEY, SERIES_KEY, WEATHER_KEY
from meterflow.sources.tables import read_table, read_tables

MODEL_INPUTS = (
    "meter_readings",
    "buildings",
    "weather_train",
    "forecast_requests",
    "weather_test",
)
EXPECTED_UNIQUE_KEYS = {
    "meter_readings": READING_KEY,
    "weather_train": WEATHER_KEY,
    "weather_test": WEATHER_KEY,
    "prior_forecasts": ("row_id",),
}
WEATHER_TABLE_BY_INPUT = {
    "meter_readings": "weather_train",
    "forecast_requests": "weather_test",
}


def column_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min, max and null count of every numeric column in the model inputs."""
    return _compute_input_ranges(spark, data_dir).drop("old_type")


def narrowing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the smallest type each numeric input column can be downcast to, and the bytes that would save."""
    return plan_downcasts(_compute_input_ranges(spark, data_dir))


def cleaning_audit(
    spark: SparkSession, data_dir: str, *, rules: CleaningRules = DEFAULT_CLEANING_RULES
) -> DataFrame:
    """Count the readings each cleaning rule drops and the remaining nulls, zeros and negatives, per site and meter type.

    ``n_window_positive`` counts positive readings that are dropped along with the false zeros.
    """
    readings, buildings = read_tables(spark, data_dir, "meter_readings", "buildings")
    reading = col("meter_reading")
    is_kept = rules.is_kept()
    in_window = rules.in_false_zero_window() & ~rules.is_outlier()
    conditions = {
        "n_rows": lit(True),
        "n_outlier": rules.is_outlier(),
        "n_window": in_window,
        "n_window_positive": in_window & (reading > 0),
        "n_kept": is_kept,
        "n_null": is_kept & reading.isNull(),
        "n_zero": is_kept & (reading == 0),
        "n_negative": is_kept & (reading < 0),
    }
    counts = {name: count_if(condition) for name, condition in conditions.items()}
    return aggregate_by_building_attribute(
        "site_id", readings, buildings, ["meter"], counts
    )


def repeated_keys_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates of each table's expected unique key, and how many of those keys have conflicting values."""
    reports = {
        name: _count_duplicate_keys(read_table(spark, data_dir, name), key)
        for name, key in EXPECTED_UNIQUE_KEYS.items()
    }
    return union_with_source(reports, "table_name")


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings and requests that match zero or multiple raw weather rows, per site.

    Both sides are pre-aggregated by site and timestamp, so the row-level join is sized without running it.
    """
    buildings = read_table(spark, data_dir, "buildings")

    def compute_coverage(df, weather):
        input_counts = aggregate_by_building_attribute(
            "site_id", df, buildings, ["ts"], {"n": count("*")}
        )
        weather_counts = weather.groupBy(*WEATHER_KEY).agg(count("*").alias("matches"))
        n, matches = col("n"), col("matches")
        return (
            input_counts.join(weather_counts, list(WEATHER_KEY), "left")
            .groupBy("site_id")
            .agg(
                total(n).alias("n_rows"),
                total(when(matches.isNull(), n)).alias("n_no_weather"),
                total(when(matches > 1, n)).alias("n_many_weather"),
                total(n * coalesce(matches, lit(1))).alias("n_joined"),
            )
        )

    reports = {
        table: compute_coverage(*read_tables(spark, data_dir, table, weather_table))
        for table, weather_table in WEATHER_TABLE_BY_INPUT.items()
    }
    return union_with_source(reports, "table_name")


def cold_start_requests(
    spark: SparkSession, data_dir: str, *, rules: CleaningRules = DEFAULT_CLEANING_RULES
) -> DataFrame:
    """Classify each requested meter by whether training history exists for it, only its building, or neither."""
    requests, readings, buildings = read_tables(
        spark, data_dir, "forecast_requests", "meter_readings", "buildings"
    )
    sources = {
        "requests": requests.select(*SERIES_KEY),
        "history": history(readings, rules).select(*SERIES_KEY),
    }
    series_counts = (
        union_with_source(sources, "source")
        .groupBy(*SERIES_KEY)
        .agg(
            *[
                count_if(col("source") == source).alias(f"n_{source}")
                for source in sources
            ]
        )
    )
    # Each window partition has one row per meter type, regardless of how many readings the building has.
    building_history_count = F.sum("n_history").over(Window.partitionBy("building_id"))
    status = (
        when(col("n_history") > 0, "known")
        .when(building_history_count > 0, "new_meter")
        .otherwise("new_building")
    )
    requested_series = series_counts.withColumn("status", status).filter(
        col("n_requests") > 0
    )
    registered_buildings = buildings.select(
        "building_id", lit(True).alias("is_registered")
    )
    return requested_series.join(registered_buildings, "building_id", "left").fillna(
        {"is_registered": False}
    )


def _compute_input_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_with_source(
        {
            name: compute_numeric_ranges(read_table(spark, data_dir, name))
            for name in MODEL_INPUTS
        },
        "table_name",
    )


def _count_duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    def has_conflicting_values(column):
        return (count(column) > 0) & (
            (count(column) < count("*")) | (F.min(column) != F.max(column))
        )

    has_conflict = reduce(
        or_,
        [
            has_conflicting_values(column)
            for column in df.columns
            if column not in key_columns
        ],
    )
    aggregates = count("*").alias("n"), has_conflict.alias("conflicts")
    key_stats = aggregate_by_key(
        df,
        key_columns,
        lambda input_df: input_df.groupBy(*key_columns).agg(*aggregates),
    )
    return key_stats.agg(
        total("n").alias("n_rows"),
        count("*").alias("n_keys"),
        count_if(col("n") > 1).alias("n_repeated_keys"),
        count_if("conflicts").alias("n_conflicting_keys"),
        coalesce(F.max("n"), lit(0)).alias("max_rows_per_key"),
    )
