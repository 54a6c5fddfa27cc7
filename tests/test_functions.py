import math
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col, lit

from meterflow.functions import clock, numeric
from tests.made_up import at, make_df, collect_sorted

# Covers the DST gap and overlap in New York, plus pre-epoch timestamps.
TIMES = [
    at("1969-12-31 22:59:59.5"),
    at("1969-12-31 23:59:59.5"),
    at("2016-01-01"),
    at("2016-03-13 02:30:15.25"),
    at("2016-11-06 01:59:59"),
]


def evaluate_on_timestamps(spark, build_expr):
    df = make_df(spark, "ts timestamp_ntz", [(ts,) for ts in TIMES])
    return [
        value
        for _, value in collect_sorted(df.withColumn("value", build_expr(col("ts"))))
    ]


def test_hour_truncation_ignores_session_time_zone(spark):
    hour_starts = evaluate_on_timestamps(
        spark, lambda ts: clock.hour_start(clock.hours_since_epoch(ts))
    )
    assert hour_starts == [
        ts.replace(minute=0, second=0, microsecond=0) for ts in TIMES
    ]


def test_hours_between_ignores_dst_transitions(spark):
    origin = datetime(1969, 1, 1, 0, 45)
    hours = evaluate_on_timestamps(
        spark, lambda ts: clock.hours_between(clock.timestamp_ntz_lit(origin), ts)
    )
    assert hours == [(ts - origin) // timedelta(hours=1) for ts in TIMES]


def test_format_and_parse_round_trip_at_second_precision(spark):
    assert evaluate_on_timestamps(spark, clock.format_time) == [
        f"{ts:%Y-%m-%d %H:%M:%S}" for ts in TIMES
    ]
    parsed = evaluate_on_timestamps(
        spark, lambda ts: clock.try_parse_timestamp(clock.format_time(ts))
    )
    assert parsed == [ts.replace(microsecond=0) for ts in TIMES]


def test_date_ordinal_and_weekday_match_python_datetime(spark):
    assert evaluate_on_timestamps(spark, clock.date_ordinal) == [
        ts.toordinal() for ts in TIMES
    ]
    assert evaluate_on_timestamps(
        spark, lambda ts: clock.hour_and_weekday_columns(ts)["weekday"]
    ) == [ts.weekday() for ts in TIMES]


def test_clip_at_zero_preserves_nulls(spark):
    df = make_df(spark, "value double", [(-1.0,), (2.0,), (None,)])
    assert collect_sorted(
        df.select(numeric.clip_at_zero(col("value")).alias("value"))
    ) == [(None,), (0.0,), (2.0,)]


@pytest.mark.parametrize(
    "factors, blend", [((2, 8), 4.0), ((0.25, 2), 0.125), ((0.25, 1), 0.0)]
)
def test_blend_inverts_log_transform_then_averages_then_clips(spark, factors, blend):
    log_predictions = [lit(math.log(factor)) for factor in factors]
    assert spark.range(1).select(
        numeric.blend_log_predictions(log_predictions)
    ).first()[0] == pytest.approx(blend)


def test_rmsle_clips_negative_forecasts_to_zero(spark):
    df = make_df(
        spark, "forecast double, actual double", [(-0.5, 0.0), (3.0, 1.0), (3.0, 3.0)]
    )
    rmsle = numeric.root_mean_square(numeric.log_error(col("forecast"), col("actual")))
    assert df.agg(rmsle).first()[0] == pytest.approx(math.log(2) / math.sqrt(3))
