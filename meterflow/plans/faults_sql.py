"""DuckDB SQL equivalents of the fault reports, excluding the approximate ones."""

OUTLIER_BUILDINGS = """
SELECT *,
       (SELECT avg(meter_reading) FROM meter_readings AS others WHERE others.meter = top.meter) AS mean_all,
       (SELECT avg(meter_reading) FROM meter_readings AS others
        WHERE others.meter = top.meter AND others.building_id <> top.building_id) AS mean_without
FROM (SELECT meter, row_number() OVER (PARTITION BY meter ORDER BY avg(meter_reading) DESC, building_id)::INT AS place,
             building_id, count(*) AS n, avg(meter_reading) AS mean_reading
      FROM meter_readings WHERE meter_reading IS NOT NULL
      GROUP BY meter, building_id
      QUALIFY place <= 10) AS top
"""

TRIM_OUTLIER_SERIES = """
WITH RECURSIVE pools AS (
    SELECT 1 AS pass, building_id, meter, ln(1 + avg(meter_reading)) AS log_mean
    FROM meter_readings WHERE meter_reading >= 0 GROUP BY building_id, meter
    UNION ALL
    SELECT pass + 1, building_id, meter, log_mean
    FROM (SELECT *, avg(log_mean) OVER () + 3 * stddev_pop(log_mean) OVER () AS bar,
                 min(log_mean) OVER () AS lowest, max(log_mean) OVER () AS highest
          FROM pools)
    WHERE log_mean <= bar AND highest > bar AND highest > lowest
)
SELECT building_id, meter, log_mean, nullif(max(pass), (SELECT max(pass) FROM pools)) AS removed_in
FROM pools GROUP BY building_id, meter, log_mean
"""

ZERO_RUNS = """
SELECT building_id, meter, min(hour) AS first_hour, max(hour) AS last_hour, count(*) AS n_hours
FROM (SELECT *, hour - to_hours(row_number() OVER (PARTITION BY building_id, meter ORDER BY hour)) AS run
      FROM (SELECT building_id, meter, date_trunc('hour', ts) AS hour
            FROM meter_readings GROUP BY ALL HAVING bool_and(meter_reading = 0)))
GROUP BY building_id, meter, run
HAVING count(*) >= 24
"""

SERIES_COVERAGE = """
SELECT building_id, meter, min(hour) AS first_hour, max(hour) AS last_hour,
       date_diff('hour', min(hour), max(hour)) + 1 AS hour_span, count(*) AS n_hours,
       count(*) FILTER (gap > 0) AS n_gaps, coalesce(max(gap), 0) AS longest_gap
FROM (SELECT *, date_diff('hour', lag(hour) OVER (PARTITION BY building_id, meter ORDER BY hour), hour) - 1 AS gap
      FROM (SELECT DISTINCT building_id, meter, date_trunc('hour', ts) AS hour
            FROM meter_readings WHERE meter_reading IS NOT NULL))
GROUP BY building_id, meter
"""

FALSE_ZERO_WINDOWS = """
WITH days AS (
    SELECT site_id, meter, ts::DATE AS day, count(*) AS n, count(*) FILTER (meter_reading = 0) AS zeros,
           10 * zeros >= 9 * n AS is_dead
    FROM meter_readings JOIN buildings USING (building_id)
    WHERE meter_reading IS NOT NULL
    GROUP BY site_id, meter, day
)
SELECT site_id, meter, min(day) AS first_day, max(day) AS last_day, count(*) AS n_days,
       sum(n)::BIGINT AS n_readings, sum(zeros)::BIGINT AS n_zero
FROM (SELECT *, row_number() OVER (PARTITION BY site_id, meter ORDER BY day)
                - row_number() OVER (PARTITION BY site_id, meter, is_dead ORDER BY day) AS run
      FROM days)
WHERE is_dead
GROUP BY site_id, meter, run
"""
