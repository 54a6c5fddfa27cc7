"""DuckDB reference queries for the data quality checks."""

from pyspark.sql.types import NumericType

from meterflow.plans.quality import (
    EXPECTED_UNIQUE_KEYS,
    MODEL_INPUTS,
    WEATHER_TABLE_BY_INPUT,
)
from meterflow.plans.shared_sql import LABELED_READINGS, IN_FALSE_ZERO_WINDOW, union_all
from meterflow.schemas import SCHEMAS

_TYPED_RANGES = union_all(
    f"""
    SELECT '{table}' AS table_name, '{field.name}' AS column_name, '{field.dataType.simpleString()}' AS old_type,
           count(*) AS n_rows, count(*) - count({field.name}) AS n_null,
           min({field.name})::DOUBLE AS min_value, max({field.name})::DOUBLE AS max_value
    FROM {table}
    """
    for table in MODEL_INPUTS
    for field in SCHEMAS[table]
    if isinstance(field.dataType, NumericType)
)

COLUMN_RANGES = f"SELECT * EXCLUDE (old_type) FROM ({_TYPED_RANGES})"

NARROWING_REPORT = f"""
WITH widths(name, bytes) AS (
    VALUES ('tinyint', 1), ('smallint', 2), ('int', 4), ('bigint', 8), ('float', 4), ('double', 8)
),
chosen AS (
    SELECT *, CASE WHEN old_type = 'double'
                       THEN if(min_value > -3.4028234663852886e38 AND max_value < 3.4028234663852886e38,
                               'float', 'double')
                   WHEN min_value > -128 AND max_value < 127 THEN 'tinyint'
                   WHEN min_value > -32768 AND max_value < 32767 THEN 'smallint'
                   WHEN min_value > -2147483648 AND max_value < 2147483647 THEN 'int'
                   ELSE old_type END AS new_type
    FROM ({_TYPED_RANGES})
)
SELECT table_name, column_name, old_type, new_type, n_rows * wide.bytes AS bytes_before,
       n_rows * narrow.bytes AS bytes_after, 100 * (1 - narrow.bytes / wide.bytes) AS pct_saved
FROM chosen JOIN widths AS wide ON wide.name = old_type JOIN widths AS narrow ON narrow.name = new_type
"""

CLEANING_AUDIT = f"""
SELECT site_id, meter, count(*) AS n_rows, count(*) FILTER (building_id = 1099) AS n_outlier,
       count(*) FILTER (in_window) AS n_window,
       count(*) FILTER (in_window AND meter_reading > 0) AS n_window_positive,
       count(*) FILTER (kept) AS n_kept, count(*) FILTER (kept AND meter_reading IS NULL) AS n_null,
       count(*) FILTER (kept AND meter_reading = 0) AS n_zero,
       count(*) FILTER (kept AND meter_reading < 0) AS n_negative
FROM (SELECT *, {IN_FALSE_ZERO_WINDOW} AS in_window, building_id <> 1099 AND NOT in_window AS kept
      FROM meter_readings)
LEFT JOIN buildings USING (building_id)
GROUP BY site_id, meter
"""

REPEATED_KEYS_REPORT = union_all(f"""
    SELECT '{table}' AS table_name, coalesce(sum(n), 0)::BIGINT AS n_rows, count(*) AS n_keys,
           count(*) FILTER (n > 1) AS n_repeated_keys, count(*) FILTER (versions > 1) AS n_conflicting_keys,
           coalesce(max(n), 0)::BIGINT AS max_rows_per_key
    FROM (SELECT sum(copies) AS n, count(*) AS versions
          FROM (SELECT *, count(*) AS copies FROM {table} GROUP BY ALL)
          GROUP BY {", ".join(key)})
    """ for table, key in EXPECTED_UNIQUE_KEYS.items())

JOIN_COVERAGE = union_all(f"""
    SELECT '{table}' AS table_name, site_id, count(*) AS n_rows, count(*) FILTER (matches = 0) AS n_no_weather,
           count(*) FILTER (matches > 1) AS n_many_weather, sum(greatest(matches, 1))::BIGINT AS n_joined
    FROM (SELECT site_id, (SELECT count(*) FROM {weather_table} AS weather
                           WHERE weather.site_id = buildings.site_id AND weather.ts = wanted.ts) AS matches
          FROM {table} AS wanted LEFT JOIN buildings USING (building_id))
    GROUP BY site_id
    """ for table, weather_table in WEATHER_TABLE_BY_INPUT.items())

COLD_START_REQUESTS = f"""
WITH known AS (SELECT building_id, meter, count(*) AS n FROM {LABELED_READINGS} GROUP BY ALL)
SELECT building_id, meter, n_requests, coalesce(n, 0) AS n_history,
       CASE WHEN n > 0 THEN 'known'
            WHEN building_id IN (SELECT building_id FROM known) THEN 'new_meter'
            ELSE 'new_building' END AS status,
       building_id IN (SELECT building_id FROM buildings) AS is_registered
FROM (SELECT building_id, meter, count(*) AS n_requests FROM forecast_requests GROUP BY ALL)
LEFT JOIN known USING (building_id, meter)
"""
