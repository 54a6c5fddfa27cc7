"""DuckDB SQL equivalent of the exploration job's summary."""

from meterflow.plans.exploration_sql import (
    CUTOFF_HISTOGRAMS,
    FORECAST_PROFILE,
    OUTLIER_IMPACT,
    TEMPERATURE_PROFILE,
)
from meterflow.plans.shared_sql import union_all

_REPORTS = {
    "cutoff_histograms": CUTOFF_HISTOGRAMS,
    "outlier_impact": OUTLIER_IMPACT,
    "temperature_profile": TEMPERATURE_PROFILE,
    "forecast_profile": FORECAST_PROFILE,
}

EXPLORATION_JOB = union_all(f"""
    SELECT '{name}' AS report, count(*) AS n_rows, count(*) FILTER (n = 0) AS n_empty,
           coalesce(sum(n), 0)::BIGINT AS n_values
    FROM ({statement})
    """ for name, statement in _REPORTS.items())
