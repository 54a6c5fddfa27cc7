"""Gap filling for hourly weather data and imputation of null measures from daily means.

A weather table is expected to cover an hourly *grid* for the expected sites and any other site it contains.
The grid is anchored at the table's latest timestamp and extends back no further than its earliest.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    dayofmonth,
    expr,
    lit,
    month,
    shiftright,
)

from meterflow.functions.clock import (
    EPOCH,
    add_hours,
    day_of,
    hours_since_epoch,
    hour_start,
    timestamp_ntz_lit,
)
from meterflow.operators.fill import forward_fill, fill_nulls_from_lookup
from meterflow.operators.joins import sample_keys
from meterflow.operators.resample import DAY, with_bucket, with_empty_buckets
from meterflow.operators.spans import (
    hour_mask,
    explode_hour_mask,
    mask_to_spans,
    merge_spans,
    span_hours,
)
from meterflow.schemas import WEATHER_MEASURES, WEATHER_KEY
from meterflow.sources.folders import materialize
from meterflow.sources.records import from_records

# Sites that must be covered even if the weather table has no rows for them.
EXPECTED_SITES = range(16)
# Measures that are often missing for whole days and are forward-filled from an earlier daily mean.
FORWARD_FILL_MEASURES = ("cloud_coverage", "precip_depth_1_hr", "sea_level_pressure")
# Key for a site and calendar day, ignoring the year.
SITE_DAY_KEY = ("site_id", "month", "day")

_ONE_HOUR = timedelta(hours=1)


@dataclass(frozen=True)
class WeatherDays:
    """Materialized weather aggregates per site and date, used to derive both gaps and fill values.

    ``rows`` contains ``site_id``, the daily ``bucket`` and its start ``ts``, the row count ``n``, a bitmask
    of ``missing`` grid hours, and ``<measure>_n`` and ``<measure>_sum`` for each measure. Each site has
    only one row per date, so downstream window functions are safe even if the input is skewed by site.
    """

    rows: DataFrame
    measures: Sequence[str]
    site_range: tuple[int, int]
    # Grid timestamp in epoch hour 0. It has the same offset within the hour as the table's latest timestamp.
    origin: datetime

    @classmethod
    def of(
        cls,
        weather: DataFrame,
        measures: Sequence[str] = WEATHER_MEASURES,
        expected_sites: Sequence[int] = EXPECTED_SITES,
    ) -> "WeatherDays":
        min_ts, max_ts, *site_bounds = weather.selectExpr(
            "min(ts)", "max(ts)", "min(site_id)", "max(site_id)"
        ).first()
        if max_ts is None:
            min_ts, max_ts, site_bounds, expected_sites = EPOCH, EPOCH, [0], []
        last_hour, offset = divmod(max_ts - EPOCH, _ONE_HOUR)
        first_hour = last_hour - (max_ts - min_ts) // _ONE_HOUR
        origin = EPOCH + offset

        seed_records = (
            {"site_id": site, "bucket": last_hour // DAY * DAY}
            for site in expected_sites
        )
        expected_sites_df = from_records(
            weather.sparkSession, seed_records, "site_id bigint, bucket bigint"
        )
        on_grid = col("ts") == add_hours(
            timestamp_ntz_lit(origin), hours_since_epoch(col("ts"))
        )
        daily_stats = (
            with_bucket(weather, DAY)
            .unionByName(expected_sites_df, allowMissingColumns=True)
            .groupBy("site_id", "bucket")
            .agg(
                count("ts").alias("n"),
                hour_mask(on_grid).alias("present"),
                *measure_exprs(measures, n="count({m})", sum="sum({m})"),
            )
        )
        end_bit_sql = f"shiftleft(1, int(least({last_hour} + 1 - bucket, {DAY})))"
        start_bit_sql = f"shiftleft(1, int(greatest({first_hour} - bucket, 0)))"
        all_days = with_empty_buckets(
            daily_stats, ["site_id"], DAY, covering=(first_hour, last_hour)
        ).withColumns(
            {
                "ts": hour_start(col("bucket")),
                "missing": expr(f"{end_bit_sql} - {start_bit_sql} - nvl(present, 0)"),
            }
        )
        site_ids = [*site_bounds, *expected_sites]
        return cls(
            materialize(all_days.drop("present")),
            measures,
            (min(site_ids), max(site_ids)),
            origin,
        )

    def missing_hours(self) -> DataFrame:
        """Return the ``site_id`` and ``ts`` of each missing grid hour, without generating the full grid."""
        hours = explode_hour_mask(self.rows, "missing")
        return hours.select(
            "site_id", self._time_in(col("bucket") + col("hour")).alias("ts")
        )

    def outages(self) -> DataFrame:
        """Return ``first_ts``, ``last_ts`` and ``n_hours`` for each maximal run of missing hours per site."""
        return merge_spans(
            mask_to_spans(self.rows, ["site_id"], "missing"), ["site_id"]
        ).select(
            "site_id",
            self._time_in(col("first")).alias("first_ts"),
            self._time_in(col("last")).alias("last_ts"),
            span_hours().alias("n_hours"),
        )

    def fills(self) -> DataFrame:
        """Return the fill values used by ``repair``, per site and calendar day.

        ``n_rows`` is the day's row count after gap filling. Each measure has ``<measure>_n`` and
        ``<measure>_mean`` for the day's observed values, ``<measure>`` for the fill value, and
        ``<measure>_site`` for its source site. On days without observations, ``FORWARD_FILL_MEASURES``
        take the last non-null mean, ordered by site, day of month and then month.
        """
        site_days = (
            with_site_day(self.rows).repartition("site_id").groupBy(*SITE_DAY_KEY)
        )
        site_days = site_days.agg(
            expr("sum(n + bit_count(missing)) AS n_rows"),
            *measure_exprs(
                self.measures,
                n="nvl(sum({m}_n), 0)",
                mean="try_divide(sum({m}_sum), sum({m}_n))",
                site="if(sum({m}_n) > 0, site_id, null)",
            ),
        ).withColumns({measure: col(f"{measure}_mean") for measure in self.measures})
        fill_columns = [
            name for measure in self._carried for name in (measure, f"{measure}_site")
        ]
        return (
            _forward_fill_across_sites(site_days, fill_columns, self.site_range)
            if fill_columns
            else site_days
        )

    def fills_by_date(self) -> DataFrame:
        """Return the fill values used by ``repair_by_date``: means per ``date``, forward-filled only within a site."""
        mean_exprs = [
            f"try_divide({measure}_sum, {measure}_n) AS {measure}"
            for measure in self.measures
        ]
        daily_means = _with_date(self.rows).selectExpr("site_id", "date", *mean_exprs)
        return forward_fill(
            daily_means, self._carried, groups=["site_id"], order=["date"]
        )

    @property
    def _carried(self) -> list[str]:
        return [
            measure for measure in self.measures if measure in FORWARD_FILL_MEASURES
        ]

    def _time_in(self, hour: Column) -> Column:
        return add_hours(timestamp_ntz_lit(self.origin), hour)


def repair(
    weather: DataFrame,
    measures: Sequence[str] = WEATHER_MEASURES,
    expected_sites: Sequence[int] = EXPECTED_SITES,
) -> DataFrame:
    """Add missing hours, flagged ``is_added``, and impute null measures from daily means. All input rows are kept."""
    days = WeatherDays.of(weather, measures, expected_sites)
    gap_filled = with_site_day(_add_missing_hours(weather, days))
    key_sample = with_site_day(sample_keys(weather))
    return fill_nulls_from_lookup(
        gap_filled, days.fills(), SITE_DAY_KEY, measures, key_sample
    ).drop("month", "day")


def repair_by_date(
    weather: DataFrame,
    measures: Sequence[str] = WEATHER_MEASURES,
    expected_sites: Sequence[int] = EXPECTED_SITES,
) -> DataFrame:
    """Like ``repair``, but never impute from another site, a later date or a mean pooled across years."""
    days = WeatherDays.of(weather, measures, expected_sites)
    gap_filled = _with_date(_add_missing_hours(weather, days))
    key_sample = _with_date(sample_keys(weather))
    return fill_nulls_from_lookup(
        gap_filled, days.fills_by_date(), ["site_id", "date"], measures, key_sample
    ).drop("date")


def deduplicate_weather(
    weather: DataFrame, measures: Sequence[str] = WEATHER_MEASURES
) -> DataFrame:
    """Average rows with the same site and timestamp to prevent fan-out in downstream joins."""
    return weather.groupBy(*WEATHER_KEY).agg(*mean_measures(measures))


def with_site_day(weather: DataFrame) -> DataFrame:
    return weather.withColumns({"month": month("ts"), "day": dayofmonth("ts")})


def mean_measures(measures: Sequence[str] = WEATHER_MEASURES) -> list[Column]:
    return [avg(measure).alias(measure) for measure in measures]


def measure_exprs(measures: Sequence[str], **templates: str) -> list[Column]:
    """Render each SQL template with each measure as ``{m}``, aliasing the result ``<measure>_<template name>``."""
    return [
        expr(f"{sql.format(m=m)} AS {m}_{name}")
        for m in measures
        for name, sql in templates.items()
    ]


def _with_date(weather: DataFrame) -> DataFrame:
    return weather.withColumn("date", day_of(col("ts")))


def _add_missing_hours(weather: DataFrame, days: WeatherDays) -> DataFrame:
    observed = weather.select(
        *WEATHER_KEY, *days.measures, lit(False).alias("is_added")
    )
    return observed.unionByName(
        days.missing_hours().withColumn("is_added", lit(True)), allowMissingColumns=True
    )


def _forward_fill_across_sites(
    site_days: DataFrame, columns: Sequence[str], site_range: tuple[int, int]
) -> DataFrame:
    """Forward-fill across sites, grouping site ids into nested blocks to cap window partitions at 65,536 rows."""
    min_site_id, max_site_id = site_range
    block_exprs = {}
    partition_columns = []
    order_columns = ["site_id", "_position"]
    for bits in (16, 32, 48):
        block_column = f"_sites_{bits}"
        block_exprs[block_column] = shiftright("site_id", bits)
        if min_site_id >> bits == max_site_id >> bits:
            partition_columns = [block_column]
            break
        order_columns.insert(0, block_column)
    keyed_days = site_days.withColumns(
        {**block_exprs, "_position": expr("100 * day + month")}
    )
    return forward_fill(keyed_days, columns, partition_columns, order_columns).select(
        *site_days.columns
    )
