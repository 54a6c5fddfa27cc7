"""Feature tables for model training and scoring."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, dayofmonth, hour, month, weekday, weekofyear

from meterflow.functions.clock import date_ordinal, format_time
from meterflow.operators.cleaning import (
    DEFAULT_CLEANING_RULES,
    CleaningRules,
    apply_cleaning_rules,
)
from meterflow.operators.features import (
    HOLDOUT_START,
    BuildingCoding,
    fit_feature_context,
    is_validation,
    scoring_weather,
    training_weather,
)
from meterflow.operators.folds import (
    FOLDS,
    SHUFFLE_SEED,
    assign_contiguous_folds,
    assign_shuffled_folds,
    time_order,
)
from meterflow.operators.matrix import build_dense_matrix
from meterflow.operators.weather import EXPECTED_SITES
from meterflow.schemas import READING_COLUMNS
from meterflow.sources.tables import read_table, read_tables


def training_table(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: CleaningRules = DEFAULT_CLEANING_RULES,
    sites: Sequence[int] = EXPECTED_SITES,
) -> DataFrame:
    """Return every cleaned reading with its eleven features and its label, ln(1 + reading).

    The features are the building, meter type, site, encoded primary use, log floor area, four imputed
    weather measures, hour and weekday.
    """
    return build_encoded_training_table(spark, data_dir, rules, sites)[0]


def baseline_table(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: CleaningRules = DEFAULT_CLEANING_RULES,
    sites: Sequence[int] = EXPECTED_SITES,
    holdout_start: datetime = HOLDOUT_START,
) -> DataFrame:
    """Like ``training_table``, but with untransformed floor area and reading, and holdout rows flagged for validation."""
    readings = apply_cleaning_rules(
        read_table(spark, data_dir, "meter_readings"), rules
    )
    baseline_features, _ = build_encoded_baseline_table(readings, data_dir, sites)
    return baseline_features.withColumn("is_validation", is_validation(holdout_start))


def scoring_table(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: CleaningRules = DEFAULT_CLEANING_RULES,
    sites: Sequence[int] = EXPECTED_SITES,
) -> DataFrame:
    """Return one row per forecast request, with the same features and primary use encoding as ``training_table``."""
    readings, buildings = read_tables(spark, data_dir, "meter_readings", "buildings")
    requests, weather = read_tables(
        spark, data_dir, "forecast_requests", "weather_test"
    )
    feature_context, _ = fit_feature_context(
        apply_cleaning_rules(readings, rules),
        buildings,
        partial(scoring_weather, weather, sites),
    )
    return replace(feature_context, sample=None).scoring_rows(
        requests, in_file_order=True
    )


def training_matrix(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: CleaningRules = DEFAULT_CLEANING_RULES,
    sites: Sequence[int] = EXPECTED_SITES,
) -> DataFrame:
    """Build a matrix for tree models from rows with valid labels: dense category codes, no nulls and a missing-value mask."""
    return build_dense_matrix(
        training_table(spark, data_dir, rules=rules, sites=sites).filter(
            col("label") >= 0
        )
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar features and formatted timestamp of each forecast request."""
    ts = col("ts")
    return read_table(spark, data_dir, "forecast_requests").select(
        "row_id",
        format_time(ts).alias("ts_text"),
        hour(ts).alias("hour"),
        weekday(ts).alias("weekday"),
        dayofmonth(ts).alias("day"),
        month(ts).alias("month"),
        weekofyear(ts).alias("iso_week"),
        date_ordinal(ts).alias("date_ordinal"),
    )


def contiguous_folds(
    spark: SparkSession,
    data_dir: str,
    *,
    folds: int = FOLDS,
    rules: CleaningRules = DEFAULT_CLEANING_RULES,
) -> DataFrame:
    """Number the cleaned readings in time order and split them into contiguous folds."""
    readings = apply_cleaning_rules(
        read_table(spark, data_dir, "meter_readings"), rules
    )
    return assign_contiguous_folds(
        readings, time_order("meter_reading"), folds, in_file_order=True
    )[0]


def shuffled_folds(
    spark: SparkSession,
    data_dir: str,
    *,
    folds: int = FOLDS,
    fold_seed: int = SHUFFLE_SEED,
    rules: CleaningRules = DEFAULT_CLEANING_RULES,
) -> DataFrame:
    """Assign the cleaned readings to random folds that are reproducible across runs."""
    return assign_shuffled_folds(
        apply_cleaning_rules(read_table(spark, data_dir, "meter_readings"), rules),
        READING_COLUMNS,
        folds,
        fold_seed,
    )


def build_encoded_training_table(
    spark: SparkSession, data_dir: str, rules: CleaningRules, sites: Sequence[int]
) -> tuple[DataFrame, BuildingCoding]:
    """Return ``training_table`` and the building encoding needed to score with a model trained on it."""
    readings, buildings, weather = read_tables(
        spark, data_dir, "meter_readings", "buildings", "weather_train"
    )
    cleaned_readings = apply_cleaning_rules(readings, rules)
    feature_context, encoding = fit_feature_context(
        cleaned_readings, buildings, partial(training_weather, weather, sites)
    )
    return feature_context.training_rows(cleaned_readings, in_file_order=True), encoding


def build_encoded_baseline_table(
    readings: DataFrame, data_dir: str, sites: Sequence[int]
) -> tuple[DataFrame, BuildingCoding]:
    """Return the baseline features and fitted building encoding for readings that are still in source file order."""
    buildings, weather = read_tables(
        readings.sparkSession, data_dir, "buildings", "weather_train"
    )
    prepare_weather = partial(training_weather, weather, sites)
    feature_context, encoding = fit_feature_context(
        readings, buildings, prepare_weather, log_area=False
    )
    return feature_context.baseline_rows(readings, in_file_order=True), encoding
