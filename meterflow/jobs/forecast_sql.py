"""DuckDB SQL equivalent of the forecast file export."""

EXPORT_FORECAST_FILE = "SELECT row_id, if(meter_reading < 0, 0, meter_reading) AS meter_reading FROM prior_forecasts"
