"""DuckDB SQL equivalents of the exploration reports."""

from meterflow.plans.shared_sql import (
    CLEANED_READINGS,
    LABELED_READINGS,
    IN_FALSE_ZERO_WINDOW,
    resample_sql,
    union_all,
)

_MEAN_READING = "count(meter_reading) AS n, avg(meter_reading) AS mean_reading"


def _histogram_sql(values_sql: str, group_key: str) -> str:
    return f"""
    WITH given AS ({values_sql}),
    bins AS (
        SELECT {group_key}, unnest(range(10))::INT AS bin,
               min(v) - if(min(v) = max(v), 0.5, 0) AS low, max(v) + if(min(v) = max(v), 0.5, 0) AS high
        FROM given GROUP BY {group_key}
    )
    SELECT {group_key}, bin, low + bin * (high - low) / 10 AS lo, low + (bin + 1) * (high - low) / 10 AS hi,
           count(*) FILTER (bin = least(9, floor(10 * (v - low) / (high - low)))) AS n
    FROM bins JOIN given USING ({group_key})
    GROUP BY {group_key}, bin, low, high
    """


PREVIEW_READINGS = f"""
SELECT (row_number() OVER (ORDER BY ts, building_id, meter, meter_reading NULLS LAST) - 1)::INT AS row_no, *
FROM {CLEANED_READINGS}
QUALIFY row_no < 20
"""

CUTOFF_HISTOGRAMS = _histogram_sql(
    """
    SELECT if(ts < TIMESTAMP '2016-05-20', 'before', 'after') AS period, meter_reading AS v
    FROM meter_readings WHERE building_id <= 104 AND meter = 0 AND meter_reading IS NOT NULL
    """,
    "period",
)

LOG_READING_HISTOGRAMS = _histogram_sql(
    f"SELECT meter, label AS v FROM {LABELED_READINGS}", "meter"
)

_STAGES = f"""(
    SELECT 'raw' AS stage, * FROM meter_readings
    UNION ALL
    SELECT 'window_removed', * FROM meter_readings WHERE NOT {IN_FALSE_ZERO_WINDOW}
)"""
_OUTLIER_IMPACT_AGGREGATES = """
    count(meter_reading) AS n, avg(meter_reading) AS mean_all,
    avg(meter_reading) FILTER (building_id = 1099) AS mean_outlier,
    avg(meter_reading) FILTER (building_id <> 1099) AS mean_rest
"""
OUTLIER_IMPACT = f"""
SELECT stage, bucket::DATE AS day, n, mean_all, mean_outlier, mean_rest
FROM {resample_sql(_STAGES, "stage", "day", _OUTLIER_IMPACT_AGGREGATES)}
"""

SITE_DAILY_MEANS = f"""
SELECT site_id, bucket::DATE AS day, n, mean_reading
FROM {resample_sql(CLEANED_READINGS + " LEFT JOIN buildings USING (building_id)", "site_id", "day", _MEAN_READING)}
"""

SERIES_DAILY_MEANS = f"""
SELECT building_id, meter, bucket::DATE AS day, n, mean_reading
FROM {resample_sql("meter_readings", "building_id, meter", "day", _MEAN_READING)}
"""

HOURLY_METER_MEANS = f"""
SELECT meter, bucket AS hour_start, n, mean_reading FROM {resample_sql(CLEANED_READINGS, "meter", "hour", _MEAN_READING)}
"""

TEMPERATURE_PROFILE = union_all(f"""
    SELECT site_id, '{grain}' AS grain, bucket AS bucket_start, n, mean AS mean_temperature
    FROM {resample_sql("weather_test", "site_id", grain, "count(air_temperature) AS n, avg(air_temperature) AS mean")}
    """ for grain in ("hour", "day"))

_SUSPECT_FORECASTS = """(
    SELECT true AS pooled, * FROM prior_forecasts JOIN forecast_requests USING (row_id) WHERE building_id <= 104
)"""
FORECAST_PROFILE = union_all(f"""
    SELECT '{grain}' AS grain, bucket AS bucket_start, n, mean_reading AS mean_forecast
    FROM {resample_sql(_SUSPECT_FORECASTS, "pooled", grain, _MEAN_READING)}
    """ for grain in ("hour", "day"))
