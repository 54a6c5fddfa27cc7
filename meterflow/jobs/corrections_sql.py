"""DuckDB SQL equivalents of the jobs that apply late-arriving readings."""

from meterflow.plans.shared_sql import IN_FALSE_ZERO_WINDOW, LATEST_DELIVERIES

PATCH_MISSING_READINGS = """
SELECT building_id, meter, ts, coalesce(stored.meter_reading, offer) AS meter_reading,
       stored.meter_reading IS NULL AND offer IS NOT NULL AS is_patched
FROM meter_readings AS stored
LEFT JOIN (SELECT building_id, meter, ts, last(meter_reading ORDER BY received_at, delivery_id) AS offer
           FROM late_readings WHERE meter_reading IS NOT NULL GROUP BY ALL) USING (building_id, meter, ts)
"""

UPSERT_LATE_READINGS = f"""
SELECT *, 'stored' AS origin FROM meter_readings ANTI JOIN late_readings USING (building_id, meter, ts)
UNION ALL
SELECT building_id, meter, ts, meter_reading, 'updated'
FROM {LATEST_DELIVERIES} SEMI JOIN meter_readings USING (building_id, meter, ts)
UNION ALL
SELECT building_id, meter, ts, meter_reading, 'inserted'
FROM {LATEST_DELIVERIES} ANTI JOIN meter_readings USING (building_id, meter, ts)
"""

REFRESH_DAILY_MEANS = f"""
SELECT building_id, meter, ts::DATE AS day, count(meter_reading) AS n, avg(meter_reading) AS mean_reading
FROM ({UPSERT_LATE_READINGS})
GROUP BY ALL
"""

REPAIR_READINGS_JOB = f"""
WITH hourly AS (
    SELECT building_id, meter, date_trunc('hour', ts)::TIMESTAMP AS hour_start, avg(meter_reading) AS raw_reading
    FROM ({UPSERT_LATE_READINGS})
    WHERE building_id <> 1099 AND NOT {IN_FALSE_ZERO_WINDOW} AND meter_reading >= 0
    GROUP BY ALL
), padded AS (
    SELECT building_id, meter, hour_start + INTERVAL (step) HOUR AS hour_start,
           max(raw_reading) FILTER (step = 0) AS raw_reading
    FROM hourly, range(6) AS steps(step)
    GROUP BY 1, 2, 3
), runs AS (
    SELECT *, lag(raw_reading) OVER series AS earlier, lead(raw_reading) OVER series AS later,
           count(*) FILTER (raw_reading IS DISTINCT FROM 0) OVER series AS run
    FROM padded WINDOW series AS (PARTITION BY building_id, meter ORDER BY hour_start)
), marked AS (
    SELECT building_id, meter, hour_start, raw_reading, CASE
        WHEN raw_reading IS NULL THEN 'missing'
        WHEN raw_reading = 0 AND count(*) FILTER (raw_reading = 0) OVER (PARTITION BY building_id, meter, run) >= 24
            THEN 'stuck'
        WHEN earlier > 0 AND later > 0 AND raw_reading - 3 * greatest(earlier, later) > 0.000001 THEN 'spike'
    END AS fault
    FROM runs
), good AS (
    SELECT building_id, meter, hour_start, epoch(hour_start) AS seconds, raw_reading AS value
    FROM marked WHERE fault IS NULL
)
SELECT marked.*, CASE
    WHEN fault IS NULL THEN raw_reading
    WHEN b.seconds - a.seconds <= 6 * 3600
        THEN a.value + (b.value - a.value) * (epoch(marked.hour_start) - a.seconds) / (b.seconds - a.seconds)
END AS meter_reading
FROM marked
ASOF LEFT JOIN good AS a
    ON a.building_id = marked.building_id AND a.meter = marked.meter AND marked.hour_start > a.hour_start
ASOF LEFT JOIN good AS b
    ON b.building_id = marked.building_id AND b.meter = marked.meter AND marked.hour_start < b.hour_start
WHERE raw_reading IS NOT NULL OR meter_reading IS NOT NULL
"""
