"""DuckDB SQL equivalents of the table preparation jobs."""

from meterflow.plans.features_sql import CODED_BUILDINGS
from meterflow.plans.shared_sql import CLEANED_READINGS


def _float_round_trip_sql(column: str) -> str:
    fits_in_float = f"max(abs({column})) OVER () < 3.4028234663852886e38"
    return f"if({fits_in_float}, try_cast({column} AS FLOAT)::DOUBLE, {column}) AS {column}"


CLEAN_READINGS = f"SELECT * FROM {CLEANED_READINGS}"

ENCODE_PRIMARY_USE = (
    f"SELECT building_id, primary_use, use_code, is_unseen FROM {CODED_BUILDINGS}"
)

NARROW_JOINED_READINGS = f"""
SELECT building_id, meter, ts, {_float_round_trip_sql("meter_reading")}, site_id, primary_use, square_feet,
       {_float_round_trip_sql("year_built")}, {_float_round_trip_sql("floor_count")}
FROM meter_readings LEFT JOIN buildings USING (building_id)
"""
