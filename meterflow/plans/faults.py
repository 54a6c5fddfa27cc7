"""Reports that detect faulty meters in the raw readings, as candidates for new cleaning rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    coalesce,
    col,
    count_if,
    create_map,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    log1p,
    percentile_approx,
    trunc,
)

from meterflow.functions.clock import day_of, hour_start
from meterflow.operators.joins import aggregate_by_building_attribute, with_site_id
from meterflow.operators.outliers import find_top_consumers, trim_high_outliers
from meterflow.operators.spans import (
    find_hour_spans,
    merge_spans,
    span_hours,
    with_gap_before,
)
from meterflow.schemas import SERIES_KEY
from meterflow.sources.tables import read_table

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# 2**13 HyperLogLog registers give distinct counts a standard error of about 1.2 percent.
SKETCH_BITS = 13


def outlier_buildings(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """Return the top buildings by mean reading per meter type, with the type's mean excluding each building."""
    return find_top_consumers(read_table(spark, data_dir, "meter_readings"), count)


def trim_outlier_series(
    spark: SparkSession, data_dir: str, *, deviations: float = 3.0
) -> DataFrame:
    """Return each meter's log mean reading and the sigma-clipping iteration, if any, that flags it as an outlier.

    Clipping is iterative because a large outlier inflates the standard deviation enough to mask smaller ones.
    """
    readings = read_table(spark, data_dir, "meter_readings").filter(
        col("meter_reading") >= 0
    )
    series_means = readings.groupBy(*SERIES_KEY).agg(
        log1p(avg("meter_reading")).alias("log_mean")
    )
    return trim_high_outliers(series_means, "log_mean", deviations)


def zero_runs(spark: SparkSession, data_dir: str, *, min_hours: int = 24) -> DataFrame:
    """Find runs of at least ``min_hours`` consecutive hours in which a meter reported only zeros."""
    zero_spans = find_hour_spans(
        _read_non_null_readings(spark, data_dir),
        SERIES_KEY,
        unless=col("meter_reading") != 0,
    )
    return (
        merge_spans(zero_spans, SERIES_KEY)
        .filter(span_hours() >= min_hours)
        .select(
            *SERIES_KEY,
            hour_start(col("first")).alias("first_hour"),
            hour_start(col("last")).alias("last_hour"),
            span_hours().alias("n_hours"),
        )
    )


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each meter's coverage: first and last hour, number of hours with a reading, and gaps."""
    covered_spans = with_gap_before(
        find_hour_spans(_read_non_null_readings(spark, data_dir), SERIES_KEY),
        SERIES_KEY,
    )
    return covered_spans.groupBy(*SERIES_KEY).agg(
        hour_start(F.min("first")).alias("first_hour"),
        hour_start(F.max("last")).alias("last_hour"),
        (F.max("last") - F.min("first") + 1).alias("hour_span"),
        F.sum(span_hours()).alias("n_hours"),
        count_if(col("gap") > 0).alias("n_gaps"),
        coalesce(F.max("gap"), lit(0)).alias("longest_gap"),
    )


def false_zero_windows(
    spark: SparkSession, data_dir: str, *, zero_percent: int = 90
) -> DataFrame:
    """Find runs of days, per site and meter type, on which at least ``zero_percent`` percent of readings were zero.

    Days without readings are ignored and do not end a run.
    """
    group_keys = ["site_id", "meter"]
    readings = _read_non_null_readings(spark, data_dir).withColumn(
        "day", day_of(col("ts"))
    )
    count_exprs = {
        "n_readings": F.count("*"),
        "n_zero": count_if(col("meter_reading") == 0),
    }
    daily_counts = aggregate_by_building_attribute(
        "site_id",
        readings,
        read_table(spark, data_dir, "buildings"),
        ["meter", "day"],
        count_exprs,
    )
    is_zero_day = 100 * col("n_zero") >= zero_percent * col("n_readings")
    period_id = count_if(~is_zero_day).over(
        Window.partitionBy(*group_keys).orderBy("day")
    )
    return (
        daily_counts.filter(col("site_id").isNotNull())
        .withColumn("period", period_id)
        .filter(is_zero_day)
        .groupBy(*group_keys, "period")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").alias("n_days"),
            F.sum("n_readings").alias("n_readings"),
            F.sum("n_zero").alias("n_zero"),
        )
        .drop("period")
    )


def approx_reading_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    percents: Sequence[int] = (5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Compute approximate reading percentiles per site and meter type, for choosing outlier thresholds."""
    readings = with_site_id(
        _read_non_null_readings(spark, data_dir),
        read_table(spark, data_dir, "buildings"),
    )
    estimates = percentile_approx(
        "meter_reading", [percent / 100 for percent in percents], QUANTILE_ACCURACY
    )
    quantiles = readings.groupBy("site_id", "meter").agg(
        F.count("*").alias("n"), estimates.alias("estimate")
    )
    percentile_pairs = arrays_zip(lit(list(percents)).alias("pct"), "estimate")
    return quantiles.select("site_id", "meter", "n", inline(percentile_pairs)).select(
        "site_id", "meter", "pct", "n", "estimate"
    )


def approx_active_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct buildings with positive readings, per meter type and day or month.

    A drop indicates a widespread outage. HyperLogLog sketches are built per day and merged for monthly counts.
    """
    positive_readings = read_table(spark, data_dir, "meter_readings").filter(
        col("meter_reading") > 0
    )
    daily_sketches = positive_readings.groupBy(
        "meter", day_of(col("ts")).alias("day")
    ).agg(
        F.count("*").alias("n"),
        hll_sketch_agg("building_id", SKETCH_BITS).alias("buildings"),
    )
    periods = create_map(lit("day"), "day", lit("month"), trunc("day", "month"))
    return (
        daily_sketches.select("*", explode(periods).alias("grain", "period_start"))
        .groupBy("meter", "grain", "period_start")
        .agg(
            F.sum("n").alias("n_readings"),
            hll_sketch_estimate(hll_union_agg("buildings")).alias("n_buildings"),
        )
    )


def _read_non_null_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "meter_readings").filter(
        col("meter_reading").isNotNull()
    )
