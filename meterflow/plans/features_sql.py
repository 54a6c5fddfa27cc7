"""DuckDB SQL equivalents of the feature tables."""

from meterflow.plans.shared_sql import (
    CLEANED_READINGS,
    ENRICHED_READINGS,
    HOUR_AND_WEEKDAY,
    log1p,
    measure_exprs,
    repair_weather_sql,
)

_WEATHER_PREDICTORS = (
    "air_temperature",
    "cloud_coverage",
    "dew_temperature",
    "precip_depth_1_hr",
)
_NUMERIC_PREDICTORS = ("square_feet", *_WEATHER_PREDICTORS)

USE_CODES = f"""(
    SELECT primary_use, (row_number() OVER (ORDER BY primary_use) - 1)::INT AS use_code
    FROM (SELECT DISTINCT primary_use FROM {CLEANED_READINGS} JOIN buildings USING (building_id) WHERE primary_use IS NOT NULL)
)"""

CODED_BUILDINGS = f"""(
    WITH codes AS {USE_CODES}
    SELECT buildings.*, primary_use IS NOT NULL AND codes.use_code IS NULL AS is_unseen,
           if(is_unseen, (SELECT count(*) FROM codes), codes.use_code)::INT AS use_code
    FROM buildings LEFT JOIN codes USING (primary_use)
)"""

TRAINING_TABLE = f"""
SELECT building_id, meter, ts, site_id, use_code AS primary_use, {log1p("square_feet")} AS square_feet,
       {", ".join(_WEATHER_PREDICTORS)}, hour, weekday, label
FROM {ENRICHED_READINGS} LEFT JOIN {USE_CODES} USING (primary_use)
"""

BASELINE_TABLE = f"""
SELECT building_id, meter, ts, site_id, use_code AS primary_use, square_feet, {", ".join(_WEATHER_PREDICTORS)},
       hour, weekday, meter_reading, ts >= TIMESTAMP '2016-10-01' AS is_validation
FROM {ENRICHED_READINGS} LEFT JOIN {USE_CODES} USING (primary_use)
"""

SCORING_TABLE = f"""
SELECT row_id, building_id, meter, ts, site_id, use_code AS primary_use, {log1p("square_feet")} AS square_feet,
       {measure_exprs("avg({m}) AS {m}", _WEATHER_PREDICTORS)}, {HOUR_AND_WEEKDAY}
FROM forecast_requests
LEFT JOIN {CODED_BUILDINGS} USING (building_id)
LEFT JOIN {repair_weather_sql("weather_test")} USING (site_id, ts)
GROUP BY ALL
"""

TRAINING_MATRIX = f"""
SELECT ts,
       (dense_rank() OVER (ORDER BY building_id NULLS LAST) - 1)::INT AS building_code,
       (dense_rank() OVER (ORDER BY site_id NULLS LAST) - 1)::INT AS site_code,
       (dense_rank() OVER (ORDER BY meter NULLS LAST) - 1)::INT AS meter_code,
       (dense_rank() OVER (ORDER BY primary_use NULLS LAST) - 1)::INT AS use_code,
       weekday, {measure_exprs("coalesce(given.{m}, avg(given.{m}) OVER (), 0) AS {m}", _NUMERIC_PREDICTORS)}, hour,
       {" + ".join(f"if(given.{name} IS NULL, {2**bit}, 0)" for bit, name in enumerate(_NUMERIC_PREDICTORS))} AS missing_mask,
       label
FROM ({TRAINING_TABLE}) AS given
WHERE label >= 0
"""

CALENDAR_FEATURES = f"""
SELECT row_id, strftime(ts, '%Y-%m-%d %H:%M:%S') AS ts_text, {HOUR_AND_WEEKDAY}, day(ts)::INT AS day,
       month(ts)::INT AS month, week(ts)::INT AS iso_week, (ts::DATE - DATE '0001-01-01' + 1)::INT AS date_ordinal
FROM forecast_requests
"""

CONTIGUOUS_FOLDS = f"""
SELECT *, (ntile(3) OVER (ORDER BY row_no) - 1)::INT AS fold
FROM (SELECT row_number() OVER (ORDER BY ts, building_id, meter, meter_reading NULLS LAST) - 1 AS row_no, *
      FROM {CLEANED_READINGS})
"""
