"""DuckDB reference queries for the output of the reading streams after all input is processed."""

from meterflow.plans.shared_sql import CLEANED_READINGS, ENRICHED_READINGS, log1p

STREAM_TRAINING_ROWS = f"""
SELECT building_id, meter, ts, site_id, primary_use, {log1p("square_feet")} AS square_feet, air_temperature,
       cloud_coverage, dew_temperature, precip_depth_1_hr, hour, weekday, label
FROM {ENRICHED_READINGS}
"""

STREAM_SITE_HOURLY_MEANS = f"""
SELECT site_id, meter, date_trunc('hour', ts) AS hour_start, count(meter_reading) AS n,
       avg(meter_reading) AS mean_reading
FROM {CLEANED_READINGS} LEFT JOIN buildings USING (building_id)
GROUP BY ALL
"""

STREAM_STUCK_METERS = """
SELECT building_id, meter, max(ts) AS last_ts, max(ts) FILTER (meter_reading <> 0) AS last_nonzero_ts,
       date_sub('hour', coalesce(last_nonzero_ts, min(ts)), last_ts) AS zero_hours, zero_hours >= 24 AS is_stuck
FROM meter_readings
WHERE meter_reading IS NOT NULL
GROUP BY building_id, meter
"""
