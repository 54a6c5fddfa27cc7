"""Clean meter readings into hourly time series by flagging faults and interpolating short gaps.

Readings are first averaged per clock hour, so window sizes are bounded by the time range, even for hot meters.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    explode,
    expr,
    first,
    greatest,
    last,
    lead,
    sequence,
    struct,
    when,
)

from meterflow.operators.grouping import aggregate_by_key
from meterflow.operators.resample import HOUR, aggregate_by_bucket, by_time
from meterflow.schemas import SERIES_KEY

# Floating-point tolerance, so a reading exactly at the threshold is not flagged as a spike.
_SPIKE_MARGIN = 1e-6


@dataclass(frozen=True)
class RepairRules:
    # Minimum number of consecutive zero-reading hours that indicates a stuck meter.
    stuck_hours: int = 24
    # An hour is a spike if both adjacent hours are positive and it exceeds them by this factor.
    spike_factor: float = 3.0
    # Maximum distance in hours between two valid readings to interpolate across.
    bridge_hours: int = 6


def repair_series(readings: DataFrame, rules: RepairRules = RepairRules()) -> DataFrame:
    """Return the mean ``raw_reading``, any ``fault`` and the cleaned ``meter_reading`` per series and ``hour_start``.

    Faults are 'missing', 'stuck' or 'spike'. Faulty hours are interpolated from the surrounding valid hours, or
    get a null reading if those are too far apart. Missing hours that cannot be interpolated are omitted.
    """

    def resample_and_repair(df):
        totals = aggregate_by_bucket(df, "meter_reading", SERIES_KEY, HOUR)
        hourly = totals.select(
            *SERIES_KEY, "bucket", (col("total") / col("n")).alias("raw_reading")
        )
        return by_time(
            _interpolate_gaps(_flag_faults(hourly, rules), rules), "hour_start"
        )

    return aggregate_by_key(
        readings.filter(col("meter_reading").isNotNull()),
        SERIES_KEY,
        resample_and_repair,
    )


def _flag_faults(hourly: DataFrame, rules: RepairRules) -> DataFrame:
    """Flag spikes and stuck hours. Every hour in a run of at least ``stuck_hours`` consecutive zeros is stuck."""
    hour = col("bucket")
    raw_reading = col("raw_reading")
    frame_offset = rules.stuck_hours - 1
    ends_zero_window = (
        count_if(raw_reading == 0).over(_series_window().rangeBetween(-frame_offset, 0))
        == rules.stuck_hours
    )
    is_stuck = bool_or("_ends_stretch").over(
        _series_window().rangeBetween(0, frame_offset)
    )

    prev_reading, next_reading = (
        when(
            lead(hour, step).over(_series_window()) == hour + step,
            lead(raw_reading, step).over(_series_window()),
        )
        for step in (-1, 1)
    )
    is_spike = (
        (prev_reading > 0)
        & (next_reading > 0)
        & (
            raw_reading - rules.spike_factor * greatest(prev_reading, next_reading)
            > _SPIKE_MARGIN
        )
    )
    flagged = hourly.withColumn("_ends_stretch", ends_zero_window)
    return flagged.select(
        *hourly.columns, when(is_stuck, "stuck").when(is_spike, "spike").alias("fault")
    )


def _interpolate_gaps(hourly: DataFrame, rules: RepairRules) -> DataFrame:
    """Linearly interpolate short gaps. Missing hours are exploded from the preceding row and share its endpoints."""
    hour, output_hour = col("bucket"), col("_at")
    valid_point = when(col("fault").isNull(), struct("bucket", "raw_reading"))
    with_endpoints = hourly.withColumns(
        {
            "_from": last(valid_point, ignorenulls=True).over(
                _series_window().rowsBetween(-rules.bridge_hours, 0)
            ),
            "_to": first(valid_point, ignorenulls=True).over(
                _series_window().rowsBetween(1, rules.bridge_hours)
            ),
            "_next": lead(hour).over(_series_window()),
        }
    )
    hour_delta = expr("_to.bucket - _from.bucket")
    reading_delta = expr("_to.raw_reading - _from.raw_reading")
    can_interpolate = hour_delta <= rules.bridge_hours
    is_observed = output_hour == hour
    hour_range = sequence(hour, when(can_interpolate, col("_next") - 1).otherwise(hour))
    interpolated = (
        col("_from.raw_reading")
        + reading_delta * (output_hour - col("_from.bucket")) / hour_delta
    )
    reading = when(is_observed & col("fault").isNull(), col("raw_reading")).when(
        can_interpolate, interpolated
    )
    return with_endpoints.withColumn("_at", explode(hour_range)).select(
        *SERIES_KEY,
        output_hour.alias("bucket"),
        when(is_observed, col("raw_reading")).alias("raw_reading"),
        when(is_observed, col("fault")).otherwise("missing").alias("fault"),
        reading.alias("meter_reading"),
    )


def _series_window() -> WindowSpec:
    return Window.partitionBy(*SERIES_KEY).orderBy("bucket")
