"""DuckDB reference queries for the non-iterative usage reports."""

from meterflow.plans.shared_sql import (
    LABELED_READINGS,
    ENRICHED_READINGS,
    HOUR_AND_WEEKDAY,
)

_READINGS_WITH_TEMPERATURE = (
    f"{ENRICHED_READINGS} WHERE label >= 0 AND air_temperature IS NOT NULL"
)

LOAD_SHAPES = f"""
SELECT primary_use, meter, weekday, hour, count(*) AS n, avg(label) AS mean_label
FROM (SELECT *, {HOUR_AND_WEEKDAY} FROM {LABELED_READINGS} LEFT JOIN buildings USING (building_id))
GROUP BY ALL
"""

TEMPERATURE_RESPONSE = f"""
SELECT site_id, meter, (5 * floor(air_temperature / 5))::BIGINT AS band_start, count(*) AS n,
       count(DISTINCT building_id) AS n_buildings, avg(label) AS mean_label
FROM {_READINGS_WITH_TEMPERATURE}
GROUP BY ALL
"""

TEMPERATURE_SLOPES = f"""
SELECT building_id, meter, count(*) AS n,
       CASE WHEN count(DISTINCT air_temperature) < 2 THEN NULL
            WHEN count(DISTINCT label) = 1 THEN 0
            ELSE covar_pop(label, air_temperature) / var_pop(air_temperature) END AS slope,
       avg(label) - slope * avg(air_temperature) AS intercept
FROM {_READINGS_WITH_TEMPERATURE}
GROUP BY building_id, meter
"""

ENERGY_INTENSITY_RANKING = f"""
SELECT *, count(*) OVER peers AS n_peers, median(intensity) OVER peers AS peer_median,
       intensity / nullif(median(intensity) OVER peers, 0) AS peer_ratio,
       row_number() OVER (PARTITION BY meter, primary_use ORDER BY intensity DESC, building_id) AS place
FROM (SELECT building_id, meter, primary_use, count(*) AS n, avg(meter_reading) / square_feet AS intensity
      FROM {LABELED_READINGS} JOIN buildings USING (building_id)
      WHERE square_feet > 0
      GROUP BY building_id, meter, primary_use, square_feet)
WINDOW peers AS (PARTITION BY meter, primary_use)
"""
