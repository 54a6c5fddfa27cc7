"""DuckDB reference queries for the output of the delivery streams after all input is processed."""

from meterflow.plans.shared_sql import FORECAST_PAIRS, LATEST_DELIVERIES

STREAM_LATEST_READINGS = f"""
SELECT building_id, meter, ts, meter_reading, delivery_id, received_at, n_deliveries
FROM {LATEST_DELIVERIES}
JOIN (SELECT building_id, meter, ts, count(DISTINCT delivery_id) AS n_deliveries FROM late_readings GROUP BY ALL)
    USING (building_id, meter, ts)
"""

STREAM_FORECAST_ERROR = f"""
SELECT meter, ts::DATE AS day, count(*) AS n, sqrt(avg(log_error * log_error)) AS rmsle
FROM {FORECAST_PAIRS}
GROUP BY ALL
"""
