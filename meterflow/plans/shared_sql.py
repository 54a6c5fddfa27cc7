"""Subqueries shared by the DuckDB reference queries.

The reference queries favor simplicity over scalability, so they validate the Spark implementation
independently instead of mirroring it. They assume the default cleaning rules.
"""

from collections.abc import Iterable

from meterflow.schemas import WEATHER_MEASURES

FORWARD_FILL_MEASURES = ("cloud_coverage", "precip_depth_1_hr", "sea_level_pressure")

IN_FALSE_ZERO_WINDOW = (
    "(building_id <= 104 AND meter = 0 AND ts < TIMESTAMP '2016-05-20')"
)
CLEANED_READINGS = f"(SELECT * FROM meter_readings WHERE building_id <> 1099 AND NOT {IN_FALSE_ZERO_WINDOW})"
LABELED_READINGS = f"(SELECT *, ln(1 + meter_reading) AS label FROM {CLEANED_READINGS} WHERE meter_reading >= 0)"
HOUR_AND_WEEKDAY = "hour(ts)::INT AS hour, (isodow(ts) - 1)::INT AS weekday"

LATEST_DELIVERIES = """(
    SELECT * FROM late_readings
    QUALIFY row_number() OVER (PARTITION BY building_id, meter, ts ORDER BY received_at DESC, delivery_id DESC) = 1
)"""

FORECAST_PAIRS = f"""(
    SELECT building_id, meter, ts, greatest(forecast.meter_reading, 0) - actual.meter_reading AS miss,
           ln(1 + greatest(forecast.meter_reading, 0)) - ln(1 + actual.meter_reading) AS log_error
    FROM prior_forecasts AS forecast
    JOIN forecast_requests USING (row_id)
    JOIN {LATEST_DELIVERIES} AS actual USING (building_id, meter, ts)
    WHERE forecast.meter_reading IS NOT NULL AND actual.meter_reading >= 0
)"""


def union_all(queries: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


def measure_exprs(template: str, measures: Iterable[str] = WEATHER_MEASURES) -> str:
    """Substitute each measure for ``{m}`` in the template and return the comma-separated expressions."""
    return ", ".join(template.format(m=measure) for measure in measures)


def log1p(expr: str) -> str:
    return f"CASE WHEN {expr} > -1 THEN ln(1 + {expr}) END"


def resample_sql(relation: str, keys: str, grain: str, aggregates: str) -> str:
    """Build a subquery that aggregates per ``bucket``, adding a null row for every hour or day in each group's range."""
    return f"""(
        WITH given AS (SELECT *, date_trunc('{grain}', ts)::TIMESTAMP AS bucket FROM {relation})
        SELECT {keys}, bucket, {aggregates}
        FROM (SELECT * FROM given
              UNION ALL BY NAME
              SELECT {keys}, unnest(generate_series(min(bucket), max(bucket), INTERVAL 1 {grain})) AS bucket
              FROM given GROUP BY {keys})
        GROUP BY {keys}, bucket
    )"""


def missing_hours(weather_table: str) -> str:
    return f"""(
        SELECT site_id, unnest((SELECT generate_series(max(ts), min(ts), -INTERVAL 1 HOUR) FROM {weather_table})) AS ts
        FROM (SELECT site_id FROM {weather_table} UNION SELECT * FROM range(16))
        EXCEPT SELECT site_id, ts FROM {weather_table}
    )"""


def add_missing_hours_sql(weather_table: str) -> str:
    return f"""(
        SELECT *, month(ts)::INT AS month, day(ts)::INT AS day, ts::DATE AS date
        FROM (SELECT *, false AS is_added FROM {weather_table}
              UNION ALL BY NAME
              SELECT *, true AS is_added FROM {missing_hours(weather_table)})
    )"""


def daily_fill_values_sql(weather_table: str) -> str:
    source_site_expr = "CASE WHEN {m}_mean IS NOT NULL THEN site_id END"
    mean_only_measures = [
        measure for measure in WEATHER_MEASURES if measure not in FORWARD_FILL_MEASURES
    ]
    return f"""(
        SELECT *, {measure_exprs("{m}_mean AS {m}_fill, " + source_site_expr + " AS {m}_site", mean_only_measures)},
               {measure_exprs("last_value({m}_mean IGNORE NULLS) OVER earlier AS {m}_fill", FORWARD_FILL_MEASURES)},
               {measure_exprs("last_value(" + source_site_expr + " IGNORE NULLS) OVER earlier AS {m}_site", FORWARD_FILL_MEASURES)}
        FROM (SELECT site_id, month, day, {measure_exprs("count({m}) AS {m}_n, avg({m}) AS {m}_mean")}
              FROM {add_missing_hours_sql(weather_table)} GROUP BY ALL)
        WINDOW earlier AS (ORDER BY site_id, day, month)
    )"""


def repair_weather_sql(weather_table: str) -> str:
    return f"""(
        SELECT site_id, ts, {measure_exprs("coalesce({m}, {m}_fill) AS {m}")}, is_added
        FROM {add_missing_hours_sql(weather_table)} JOIN {daily_fill_values_sql(weather_table)} USING (site_id, month, day)
    )"""


ENRICHED_READINGS = f"""(
    SELECT *, {HOUR_AND_WEEKDAY}, {log1p("meter_reading")} AS label
    FROM {CLEANED_READINGS}
    LEFT JOIN buildings USING (building_id)
    LEFT JOIN {repair_weather_sql("weather_train")} USING (site_id, ts)
)"""
