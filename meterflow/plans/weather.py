"""Weather imputation, with reports on missing data and imputation quality."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, month, try_divide, when, zeroifnull

from meterflow.functions.clock import day_of
from meterflow.functions.numeric import root_mean_square
from meterflow.operators.fill import forward_fill
from meterflow.operators.joins import skew_join
from meterflow.operators.reshape import (
    union_with_source,
    summarize_columns,
    unpivot_columns,
)
from meterflow.operators.weather import (
    EXPECTED_SITES,
    SITE_DAY_KEY,
    WeatherDays,
    deduplicate_weather,
    measure_exprs,
    repair,
    repair_by_date,
    with_site_day,
)
from meterflow.schemas import WEATHER_MEASURES
from meterflow.session import run_concurrently
from meterflow.sources.folders import materialize
from meterflow.sources.tables import read_table, read_tables

WEATHER_TABLES = ("weather_train", "weather_test")


def repair_weather(
    spark: SparkSession, data_dir: str, *, sites: Sequence[int] = EXPECTED_SITES
) -> DataFrame:
    """Return the training weather used by the models, with missing hours added and nulls imputed from daily means."""
    return repair(read_table(spark, data_dir, "weather_train"), WEATHER_MEASURES, sites)


def repair_weather_by_date(
    spark: SparkSession, data_dir: str, *, sites: Sequence[int] = EXPECTED_SITES
) -> DataFrame:
    """Impute the forecast-period weather without leaking values from another year, site or later date."""
    return repair_by_date(
        read_table(spark, data_dir, "weather_test"), WEATHER_MEASURES, sites
    )


def forward_fill_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union and deduplicate both weather tables, then forward-fill each measure per site."""
    train, test = read_tables(spark, data_dir, *WEATHER_TABLES)
    observations = deduplicate_weather(train.unionByName(test)).withColumn(
        "date", day_of(col("ts"))
    )
    # The forward fill reads this DataFrame twice. Spark reuses the shuffle only if neither branch adds its own filter.
    observations = observations.filter(
        "site_id IS NOT NULL AND date IS NOT NULL"
    ).repartition("site_id", "date")
    return forward_fill(
        observations, WEATHER_MEASURES, groups=["site_id"], order=["date", "ts"]
    ).drop("date")


def missing_weather_hours(
    spark: SparkSession, data_dir: str, *, sites: Sequence[int] = EXPECTED_SITES
) -> DataFrame:
    """Return the missing hours per site in each of the two weather tables."""
    coverage = _load_weather_coverage(spark, data_dir, sites)
    return union_with_source(
        {name: days.missing_hours() for name, days in coverage.items()}, "table_name"
    )


def weather_outages(
    spark: SparkSession, data_dir: str, *, sites: Sequence[int] = EXPECTED_SITES
) -> DataFrame:
    """Return the start, end and duration of each run of consecutive missing weather hours, per site."""
    return union_with_source(
        {
            name: days.outages()
            for name, days in _load_weather_coverage(spark, data_dir, sites).items()
        },
        "table_name",
    )


def site_day_fill_values(
    spark: SparkSession, data_dir: str, *, sites: Sequence[int] = EXPECTED_SITES
) -> DataFrame:
    """Return the observed mean and fill value per site, day of year and measure for the forecast period."""

    def build_fill_columns(measure):
        return {
            "n": col(f"{measure}_n"),
            "mean_value": col(f"{measure}_mean"),
            "fill_value": col(measure),
            "from_site_id": col(f"{measure}_site"),
        }

    fill_values = WeatherDays.of(
        read_table(spark, data_dir, "weather_test"), WEATHER_MEASURES, sites
    ).fills()
    return unpivot_columns(
        fill_values, SITE_DAY_KEY, WEATHER_MEASURES, "measure", build_fill_columns
    )


def imputation_audit(
    spark: SparkSession, data_dir: str, *, sites: Sequence[int] = EXPECTED_SITES
) -> DataFrame:
    """Count the values that were observed, mean-imputed, forward-filled or left null, per site and measure."""

    def build_imputation_counts(measure):
        n_observed = col(f"{measure}_n")
        source_site = col(f"{measure}_site")

        def count_missing_if(condition):
            return F.sum(when(condition, col("n_rows") - n_observed).otherwise(0))

        return {
            "n_rows": F.sum("n_rows"),
            "n_observed": F.sum(n_observed),
            "n_day_mean": count_missing_if(n_observed > 0),
            "n_carried": count_missing_if(
                (n_observed == 0) & (source_site == col("site_id"))
            ),
            "n_other_site": count_missing_if(source_site != col("site_id")),
            "n_left_null": count_missing_if(source_site.isNull()),
        }

    fill_values = WeatherDays.of(
        read_table(spark, data_dir, "weather_train"), WEATHER_MEASURES, sites
    ).fills()
    return summarize_columns(
        fill_values, ["site_id"], WEATHER_MEASURES, "measure", build_imputation_counts
    )


def imputation_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the leave-one-out MAE and RMSE of daily mean imputation, per site and measure."""
    weather = with_site_day(read_table(spark, data_dir, "weather_train"))
    daily_totals = weather.groupBy(*SITE_DAY_KEY).agg(
        *measure_exprs(WEATHER_MEASURES, n="count({m})", sum="sum({m})")
    )

    def build_error_metrics(measure):
        leave_one_out_mean = try_divide(
            col(f"{measure}_sum") - col(measure), col(f"{measure}_n") - 1
        )
        error = col(measure) - leave_one_out_mean
        return {
            "n": count(error),
            "mae": avg(F.abs(error)),
            "rmse": root_mean_square(error),
        }

    joined_df = skew_join(weather, daily_totals, SITE_DAY_KEY, in_file_order=True)
    return summarize_columns(
        joined_df, ["site_id"], WEATHER_MEASURES, "measure", build_error_metrics
    )


def weather_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare training and forecast-period weather per site, month and measure.

    ``n_outside`` counts values outside the training range, where tree models cannot extrapolate.
    """
    keys = ["site_id", "month"]
    train, test = (
        df.withColumn("month", month("ts"))
        for df in read_tables(spark, data_dir, *WEATHER_TABLES)
    )
    train_aggregates = measure_exprs(
        WEATHER_MEASURES,
        n_train="count({m})",
        mean_train="avg({m})",
        min="min({m})",
        max="max({m})",
    )
    train_stats = materialize(train.groupBy(*keys).agg(*train_aggregates))
    out_of_range_expr = "count_if({m} < {m}_min OR {m} > {m}_max)"
    test_aggregates = measure_exprs(
        WEATHER_MEASURES,
        n_test="count({m})",
        mean_test="avg({m})",
        n_outside=out_of_range_expr,
    )
    test_stats = (
        skew_join(test, train_stats, keys, in_file_order=True)
        .groupBy(*keys)
        .agg(*test_aggregates)
    )

    def build_drift_metrics(measure):
        n_train, n_test, n_outside = (
            zeroifnull(f"{measure}_n_{suffix}")
            for suffix in ("train", "test", "outside")
        )
        return {
            "n_train": n_train,
            "n_test": n_test,
            "mean_train": col(f"{measure}_mean_train"),
            "mean_test": col(f"{measure}_mean_test"),
            "n_outside": when(n_train > 0, n_outside),
        }

    return unpivot_columns(
        train_stats.join(test_stats, keys, "full"),
        keys,
        WEATHER_MEASURES,
        "measure",
        build_drift_metrics,
    )


def _load_weather_coverage(
    spark: SparkSession, data_dir: str, sites: Sequence[int]
) -> dict[str, WeatherDays]:
    """Load the daily coverage of both weather tables, without aggregating any measures."""
    dfs = read_tables(spark, data_dir, *WEATHER_TABLES)
    coverage = run_concurrently(
        spark, [partial(WeatherDays.of, df, [], sites) for df in dfs]
    )
    return dict(zip(WEATHER_TABLES, coverage))
