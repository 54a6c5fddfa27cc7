"""DuckDB reference query for the output of the weather stream after all input is processed."""

from meterflow.plans.shared_sql import measure_exprs

STREAM_WEATHER_DAY_MEANS = f"""
SELECT site_id, month(ts)::INT AS month, day(ts)::INT AS day, count(*) AS n_rows, {measure_exprs("avg({m}) AS {m}")}
FROM weather_test
GROUP BY ALL
"""
