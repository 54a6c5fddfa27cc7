"""DuckDB SQL equivalents of the forecast evaluation reports and baseline forecasts."""

from meterflow.plans.shared_sql import (
    FORECAST_PAIRS,
    LABELED_READINGS,
    HOUR_AND_WEEKDAY,
    union_all,
)

VALIDATE_FORECAST_FILE = """
SELECT count(*) AS n_rows, (SELECT count(*) FROM forecast_requests) AS n_expected,
       count(*) = (SELECT count(*) FROM forecast_requests) AS count_matches,
       (SELECT count(*) FROM forecast_requests ANTI JOIN prior_forecasts USING (row_id)) AS n_missing,
       (SELECT count(*) FROM prior_forecasts ANTI JOIN forecast_requests USING (row_id)) AS n_unknown,
       count(*) - count(DISTINCT row_id) AS n_repeated, count(*) - count(meter_reading) AS n_null,
       count(*) FILTER (meter_reading < 0) AS n_negative,
       count(*) = (SELECT count(*) FROM forecast_requests)
           AND count(*) = (SELECT count(DISTINCT row_id) FROM prior_forecasts JOIN forecast_requests USING (row_id)
                           WHERE meter_reading >= 0) AS is_complete
FROM prior_forecasts
"""

FORECAST_ACCURACY = union_all(f"""
    SELECT '{scope}' AS scope, scope_id, count(*) AS n, sqrt(avg(log_error * log_error)) AS rmsle,
           avg(log_error) AS log_bias, sqrt(avg(miss * miss)) AS rmse
    FROM (SELECT *, {scope_id}::BIGINT AS scope_id FROM {FORECAST_PAIRS} LEFT JOIN buildings USING (building_id))
    GROUP BY scope_id
    """ for scope, scope_id in {"all": 0, "meter": "meter", "site": "site_id"}.items())

WORST_FORECAST_SERIES = f"""
SELECT row_number() OVER (ORDER BY squared_error DESC, building_id, meter)::INT AS place, *,
       sqrt(squared_error / n) AS rmsle
FROM (SELECT building_id, meter, count(*) AS n, sum(log_error * log_error) AS squared_error
      FROM {FORECAST_PAIRS} GROUP BY ALL)
QUALIFY place <= 100
"""

MEAN_PROFILE_FORECAST = f"""
WITH past AS (SELECT *, {HOUR_AND_WEEKDAY} FROM {LABELED_READINGS}),
profiles AS (SELECT building_id, meter, weekday, hour, count(*) AS n, avg(label) AS mean FROM past GROUP BY ALL),
series AS (SELECT building_id, meter, count(*) AS n, avg(label) AS mean FROM past GROUP BY ALL),
meters AS (SELECT meter, count(*) AS n, avg(label) AS mean FROM past GROUP BY ALL)
SELECT row_id,
       CASE WHEN profiles.n > 0 THEN 'profile' WHEN series.n > 0 THEN 'series' WHEN meters.n > 0 THEN 'meter'
            WHEN EXISTS (FROM past) THEN 'all' END AS basis,
       coalesce(profiles.n, series.n, meters.n, (SELECT count(*) FROM past)) AS n_history,
       exp(coalesce(profiles.mean, series.mean, meters.mean, (SELECT avg(label) FROM past))) - 1 AS meter_reading
FROM (SELECT *, {HOUR_AND_WEEKDAY} FROM forecast_requests)
LEFT JOIN profiles USING (building_id, meter, weekday, hour)
LEFT JOIN series USING (building_id, meter)
LEFT JOIN meters USING (meter)
"""

MEAN_MODEL_HOLDOUT = f"""
WITH past AS (SELECT * FROM {LABELED_READINGS} WHERE ts < TIMESTAMP '2016-10-01'),
series AS (SELECT building_id, meter, avg(label) AS mean FROM past GROUP BY ALL),
meters AS (SELECT meter, avg(label) AS mean FROM past GROUP BY ALL)
SELECT meter, date_trunc('month', ts)::DATE AS month_start, count(*) AS n, count(*) - count(series.mean) AS n_cold,
       sqrt(avg((coalesce(series.mean, meters.mean, (SELECT avg(label) FROM past), 0) - label) ** 2)) AS rmsle
FROM {LABELED_READINGS} LEFT JOIN series USING (building_id, meter) LEFT JOIN meters USING (meter)
WHERE ts >= TIMESTAMP '2016-10-01'
GROUP BY meter, month_start
"""
