from time import sleep

import pytest
from meterflow.streaming import (
    deliveries,
    deliveries_sql,
    exports,
    exports_sql,
    readings,
    readings_sql,
    weather,
    weather_sql,
)
from tests.made_up import (
    HOUR,
    add_file,
    at,
    make_edge_case_tables,
    collect_sorted,
    write_tables,
)

NOON = at("2017-01-01 12:00")

MERGE_STREAMS = [
    (
        readings.stream_site_hourly_means,
        "meter_readings",
        readings_sql.STREAM_SITE_HOURLY_MEANS,
    ),
    (readings.stream_stuck_meters, "meter_readings", readings_sql.STREAM_STUCK_METERS),
    (
        weather.stream_weather_day_means,
        "weather_test",
        weather_sql.STREAM_WEATHER_DAY_MEANS,
    ),
    (
        deliveries.stream_latest_readings,
        "late_readings",
        deliveries_sql.STREAM_LATEST_READINGS,
    ),
    (
        deliveries.stream_forecast_error,
        "late_readings",
        deliveries_sql.STREAM_FORECAST_ERROR,
    ),
]
APPEND_STREAMS = [
    (
        readings.stream_training_rows,
        "meter_readings",
        readings_sql.STREAM_TRAINING_ROWS,
    ),
    (exports.stream_reading_files, "reading_files", exports_sql.STREAM_READING_FILES),
]


def parametrize_streams(streams):
    return pytest.mark.parametrize(
        "job, source, statement", streams, ids=[job.__name__ for job, _, _ in streams]
    )


def prepare_backfill_source(data_dir, source_table):
    """Write the edge-case tables, withholding a third of the source table's rows.

    Return the data directory and a callback that backfills those rows in a file backdated by 30 days.
    """
    tables = make_edge_case_tables()
    rows = tables[source_table]
    write_tables(data_dir, {**tables, source_table: rows[0::3]})
    add_file(data_dir, source_table, rows[1::3])
    return str(data_dir), lambda: add_file(
        data_dir, source_table, rows[2::3], days_old=30
    )


def test_corrections_update_or_retract_daily_forecast_error(spark, tmp_path):
    tables = {"forecast_requests": [(1, 7, 0, NOON)], "prior_forecasts": [(1, 3.0)]}
    data_dir = write_tables(tmp_path / "in", tables)

    def process_delivery(delivery_id, reading):
        add_file(
            data_dir,
            "late_readings",
            [(delivery_id, NOON + delivery_id * HOUR, 7, 0, NOON, reading)],
        )
        return collect_sorted(
            deliveries.stream_forecast_error(spark, data_dir, str(tmp_path)),
            "n",
            "rmsle",
        )

    assert process_delivery(2, 3.0) == [(1, 0.0)]
    assert process_delivery(1, 99.0) == [(1, 0.0)]
    assert process_delivery(3, None) == []
