"""Reports on how energy usage varies with time of week, season, building and temperature."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    expr,
    floor,
    try_divide,
    var_pop,
    when,
)

from meterflow.functions.clock import hour_and_weekday_columns
from meterflow.operators.backfitting import fit_additive_effects
from meterflow.operators.cleaning import DEFAULT_CLEANING_RULES, CleaningRules, history
from meterflow.operators.features import Surroundings, select_building_predictors
from meterflow.operators.joins import aggregate_by_building_attribute
from meterflow.operators.ordering import rank_within_group
from meterflow.operators.weather import repair
from meterflow.schemas import SERIES_KEY, WEATHER_KEY
from meterflow.sources.folders import materialize
from meterflow.sources.tables import read_table, read_tables


def load_shapes(
    spark: SparkSession, data_dir: str, *, rules: CleaningRules = DEFAULT_CLEANING_RULES
) -> DataFrame:
    """Compute weekly load profiles: mean ln(1 + reading) per primary use, meter type, weekday and hour."""
    readings, buildings = read_tables(spark, data_dir, "meter_readings", "buildings")
    history_df = history(readings, rules).withColumns(
        hour_and_weekday_columns(col("ts"))
    )
    aggregates = {"n": count("*"), "total": F.sum("label")}
    profiles = aggregate_by_building_attribute(
        "primary_use", history_df, buildings, ["meter", "weekday", "hour"], aggregates
    )
    return profiles.withColumn("mean_label", col("total") / col("n")).drop("total")


def additive_load_model(
    spark: SparkSession,
    data_dir: str,
    *,
    sweeps: int = 10,
    rules: CleaningRules = DEFAULT_CLEANING_RULES,
) -> DataFrame:
    """Estimate the multiplier on baseline energy usage for each building, meter type, month, weekday and hour.

    Unlike simple group means, these estimates are not biased by buildings reporting over different periods.
    """
    effects = fit_additive_effects(
        history(read_table(spark, data_dir, "meter_readings"), rules), sweeps
    )
    return effects.select(
        "factor", "factor_value", "n", exp("effect").alias("multiplier")
    )


def temperature_response(
    spark: SparkSession,
    data_dir: str,
    *,
    band_degrees: int = 5,
    rules: CleaningRules = DEFAULT_CLEANING_RULES,
) -> DataFrame:
    """Compute mean ln(1 + reading) per site, meter type and air temperature band."""
    group_keys = ["site_id", "meter", "band_start"]
    band_start = (band_degrees * floor(col("air_temperature") / band_degrees)).alias(
        "band_start"
    )
    building_totals = (
        _load_readings_with_temperature(spark, data_dir, rules, by=[band_start])
        .groupBy(*group_keys, "building_id")
        .agg(F.sum("weight").alias("n"), expr("sum(weight * label) AS total"))
    )
    return building_totals.groupBy(*group_keys).agg(
        F.sum("n").alias("n"),
        count("*").alias("n_buildings"),
        (F.sum("total") / F.sum("n")).alias("mean_label"),
    )


def temperature_slopes(
    spark: SparkSession, data_dir: str, *, rules: CleaningRules = DEFAULT_CLEANING_RULES
) -> DataFrame:
    """Fit a least-squares regression of ln(1 + reading) on air temperature for each meter.

    Slope and intercept are null for a meter with only one distinct temperature. The fit uses mergeable moments,
    so no task needs all of a meter's rows. Spark's moment aggregates do not support weights, so the moments are
    computed per distinct weight and then pooled.
    """
    agg_funcs = {"lowest": F.min, "highest": F.max, "x": avg, "variance": var_pop}
    aggregates = [
        agg_func("air_temperature").alias(name) for name, agg_func in agg_funcs.items()
    ]
    moment_exprs = (
        "sum(weight) AS n",
        "avg(x) AS x",
        "avg(label) AS y",
        "var_pop(x) + avg(variance) AS xx",
        "covar_pop(x, label) AS xy",
        "min(lowest) AS x_min",
        "max(highest) AS x_max",
        "min(label) AS y_min",
        "max(label) AS y_max",
    )
    readings = _load_readings_with_temperature(
        spark, data_dir, rules, aggregates=aggregates
    )
    meter_window = Window.partitionBy(*SERIES_KEY)
    weighted_means = {
        f"{name}_mean": expr(f"sum(n * {name})").over(meter_window)
        / F.sum("n").over(meter_window)
        for name in "xy"
    }
    moments_by_weight = (
        readings.groupBy(*SERIES_KEY, "weight")
        .agg(*map(expr, moment_exprs))
        .withColumns(weighted_means)
    )

    can_fit = F.min("x_min") < F.max("x_max")
    # Floating-point error would otherwise give a meter with constant readings a tiny nonzero slope.
    is_constant = can_fit & (F.min("y_min") == F.max("y_max"))
    slope = expr(
        "try_divide(sum(n * (xy + (x - x_mean) * (y - y_mean))), sum(n * (xx + pow(x - x_mean, 2))))"
    )
    return moments_by_weight.groupBy(*SERIES_KEY).agg(
        F.sum("n").alias("n"),
        when(is_constant, 0.0).when(can_fit, slope).alias("slope"),
        when(is_constant, F.min("y_min"))
        .when(can_fit, F.max("y_mean") - slope * F.max("x_mean"))
        .alias("intercept"),
    )


def energy_intensity_ranking(
    spark: SparkSession, data_dir: str, *, rules: CleaningRules = DEFAULT_CLEANING_RULES
) -> DataFrame:
    """Rank meters by mean reading per square foot within each meter type and primary use.

    A ``peer_ratio`` far from 1 suggests an inefficient building or a meter that reports in the wrong unit.
    """
    readings, buildings = read_tables(spark, data_dir, "meter_readings", "buildings")
    meters = history(readings, rules).groupBy(*SERIES_KEY)
    meters = meters.agg(count("*").alias("n"), avg("meter_reading").alias("mean"))
    intensities = meters.join(
        buildings.filter(col("square_feet") > 0), "building_id"
    ).select(
        *SERIES_KEY,
        "primary_use",
        "n",
        (col("mean") / col("square_feet")).alias("intensity"),
    )
    ranked_df = rank_within_group(
        intensities, ["meter", "primary_use"], "intensity", ties=["building_id"]
    )
    peer_ratio = try_divide("intensity", "peer_median").alias("peer_ratio")
    return ranked_df.select(
        *intensities.columns, "n_peers", "peer_median", peer_ratio, "place"
    )


def _load_readings_with_temperature(
    spark: SparkSession,
    data_dir: str,
    rules: CleaningRules,
    by: Sequence[Column] = (),
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Join valid readings to aggregates of the observed or imputed air temperature by site and timestamp.

    Duplicate weather rows are collapsed into a ``weight`` before the join to avoid fan-out and hot keys.
    """
    readings, buildings, weather = read_tables(
        spark, data_dir, "meter_readings", "buildings", "weather_train"
    )
    temperatures = repair(weather, ["air_temperature"]).filter(
        col("air_temperature").isNotNull()
    )
    weighted_weather = materialize(
        temperatures.groupBy(*WEATHER_KEY, *by).agg(
            count("*").alias("weight"), *aggregates
        )
    )
    enriched_df = Surroundings(
        select_building_predictors(buildings), weighted_weather
    ).attach(history(readings, rules), in_file_order=True)
    return enriched_df.filter(col("weight").isNotNull())
