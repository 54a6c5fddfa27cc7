"""DuckDB reference queries for the weather reports."""

from meterflow.plans.shared_sql import (
    FORWARD_FILL_MEASURES,
    add_missing_hours_sql,
    daily_fill_values_sql,
    missing_hours,
    measure_exprs,
    repair_weather_sql,
    union_all,
)
from meterflow.schemas import WEATHER_MEASURES

REPAIR_WEATHER = f"SELECT * FROM {repair_weather_sql('weather_train')}"

REPAIR_WEATHER_BY_DATE = f"""
WITH hours AS {add_missing_hours_sql("weather_test")},
dates AS (
    SELECT site_id, date,
           {measure_exprs("avg({m}) AS {m}_fill", [measure for measure in WEATHER_MEASURES if measure not in FORWARD_FILL_MEASURES])},
           {measure_exprs("last_value(avg({m}) IGNORE NULLS) OVER earlier AS {m}_fill", FORWARD_FILL_MEASURES)}
    FROM hours GROUP BY site_id, date
    WINDOW earlier AS (PARTITION BY site_id ORDER BY date)
)
SELECT site_id, ts, {measure_exprs("coalesce({m}, {m}_fill) AS {m}")}, is_added
FROM hours JOIN dates USING (site_id, date)
"""

FORWARD_FILL_WEATHER = f"""
SELECT site_id, ts, {measure_exprs("last_value(avg({m}) IGNORE NULLS) OVER earlier AS {m}")}
FROM (SELECT * FROM weather_train UNION ALL BY NAME SELECT * FROM weather_test)
GROUP BY site_id, ts
WINDOW earlier AS (PARTITION BY site_id ORDER BY ts)
"""

MISSING_WEATHER_HOURS = union_all(
    f"SELECT '{table}' AS table_name, * FROM {missing_hours(table)}"
    for table in ("weather_train", "weather_test")
)

WEATHER_OUTAGES = f"""
SELECT table_name, site_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_hours
FROM (SELECT *, ts - to_hours(row_number() OVER (PARTITION BY table_name, site_id ORDER BY ts)) AS run
      FROM ({MISSING_WEATHER_HOURS}))
GROUP BY table_name, site_id, run
"""

SITE_DAY_FILL_VALUES = f"WITH fills AS {daily_fill_values_sql('weather_test')}\n" + union_all(
    f"""
    SELECT site_id, month, day, '{m}' AS measure, {m}_n AS n, {m}_mean AS mean_value, {m}_fill AS fill_value,
           {m}_site AS from_site_id
    FROM fills
    """ for m in WEATHER_MEASURES
)

_CELLS = f"SELECT * FROM {add_missing_hours_sql('weather_train')} JOIN {daily_fill_values_sql('weather_train')} USING (site_id, month, day)"
IMPUTATION_AUDIT = f"WITH cells AS ({_CELLS})\n" + union_all(f"""
    SELECT site_id, '{m}' AS measure, count(*) AS n_rows, count({m}) AS n_observed,
           count(*) FILTER ({m} IS NULL AND {m}_mean IS NOT NULL) AS n_day_mean,
           count(*) FILTER ({m}_mean IS NULL AND {m}_site = site_id) AS n_carried,
           count(*) FILTER ({m}_mean IS NULL AND {m}_site <> site_id) AS n_other_site,
           count(*) FILTER ({m}_fill IS NULL) AS n_left_null
    FROM cells GROUP BY site_id
    """ for m in WEATHER_MEASURES)

IMPUTATION_ERROR = union_all(f"""
    SELECT site_id, '{m}' AS measure, count(miss) AS n, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse
    FROM (SELECT site_id, {m} - avg({m}) OVER (
              PARTITION BY site_id, month(ts), day(ts)
              ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW) AS miss
          FROM weather_train)
    GROUP BY site_id
    """ for m in WEATHER_MEASURES)

WEATHER_DRIFT = union_all(f"""
    SELECT site_id, month, '{m}' AS measure, count(train) AS n_train, count(test) AS n_test,
           avg(train) AS mean_train, avg(test) AS mean_test,
           CASE WHEN count(train) > 0 THEN count(*) FILTER (test < low OR test > high) END AS n_outside
    FROM (SELECT *, min(train) OVER months AS low, max(train) OVER months AS high
          FROM (SELECT site_id, month(ts)::INT AS month, {m} AS train FROM weather_train
                UNION ALL BY NAME
                SELECT site_id, month(ts)::INT AS month, {m} AS test FROM weather_test)
          WINDOW months AS (PARTITION BY site_id, month))
    GROUP BY site_id, month
    """ for m in WEATHER_MEASURES)
