"""Input table schemas, key columns and column groups shared across the library."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

SERIES_KEY = ("building_id", "meter")
READING_KEY = (*SERIES_KEY, "ts")
READING_COLUMNS = (*READING_KEY, "meter_reading")
WEATHER_KEY = ("site_id", "ts")

WEATHER_MEASURES = (
    "air_temperature",
    "cloud_coverage",
    "dew_temperature",
    "precip_depth_1_hr",
    "sea_level_pressure",
    "wind_direction",
    "wind_speed",
)

_BIGINT = LongType()
_INT = IntegerType()
_DOUBLE = DoubleType()
_TEXT = StringType()
_TIME = TimestampNTZType()


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


_WEATHER_SCHEMA = _build_schema(
    site_id=_BIGINT, ts=_TIME, **dict.fromkeys(WEATHER_MEASURES, _DOUBLE)
)

SCHEMAS = {
    "meter_readings": _build_schema(
        building_id=_BIGINT, meter=_INT, ts=_TIME, meter_reading=_DOUBLE
    ),
    "buildings": _build_schema(
        building_id=_BIGINT,
        site_id=_BIGINT,
        primary_use=_TEXT,
        square_feet=_BIGINT,
        year_built=_DOUBLE,
        floor_count=_DOUBLE,
    ),
    "weather_train": _WEATHER_SCHEMA,
    "weather_test": _WEATHER_SCHEMA,
    "forecast_requests": _build_schema(
        row_id=_BIGINT, building_id=_BIGINT, meter=_INT, ts=_TIME
    ),
    "prior_forecasts": _build_schema(row_id=_BIGINT, meter_reading=_DOUBLE),
    "late_readings": _build_schema(
        delivery_id=_BIGINT,
        received_at=_TIME,
        building_id=_BIGINT,
        meter=_INT,
        ts=_TIME,
        meter_reading=_DOUBLE,
    ),
    "reading_files": _build_schema(file_id=_BIGINT, file_name=_TEXT, csv_text=_TEXT),
}
