"""Registry of the reports and jobs that can be run by name."""

from meterflow.jobs import (
    baseline,
    comparison,
    corrections,
    forecast,
    ingest,
    prepare,
    promotion,
    tuning,
)
from meterflow.jobs.exploration import exploration_job
from meterflow.plans import (
    exploration,
    faults,
    features,
    forecasts,
    quality,
    usage,
    weather,
)
from meterflow.streaming import deliveries, exports, readings, requests
from meterflow.streaming.weather import stream_weather_day_means

JOB_GROUPS = {
    "Loading": (
        ingest.load_csv_inputs,
        ingest.ingest_reading_files,
        ingest.quarantine_reading_lines,
    ),
    "Checking the inputs": (
        quality.column_ranges,
        quality.narrowing_report,
        quality.repeated_keys_report,
        quality.join_coverage,
        quality.cleaning_audit,
        quality.cold_start_requests,
    ),
    "Finding faulty meters": (
        faults.outlier_buildings,
        faults.trim_outlier_series,
        faults.zero_runs,
        faults.false_zero_windows,
        faults.series_coverage,
        faults.approx_reading_quantiles,
        faults.approx_active_buildings,
    ),
    "Cleaning and correcting readings": (
        prepare.clean_readings,
        prepare.narrow_joined_readings,
        corrections.patch_missing_readings,
        corrections.upsert_late_readings,
        corrections.refresh_daily_means,
        corrections.repair_readings_job,
    ),
    "Weather": (
        weather.repair_weather,
        weather.repair_weather_by_date,
        weather.forward_fill_weather,
        weather.missing_weather_hours,
        weather.weather_outages,
        weather.site_day_fill_values,
        weather.imputation_audit,
        weather.imputation_error,
        weather.weather_drift,
    ),
    "Exploring": (
        exploration_job,
        exploration.preview_readings,
        exploration.cutoff_histograms,
        exploration.log_reading_histograms,
        exploration.outlier_impact,
        exploration.site_daily_means,
        exploration.series_daily_means,
        exploration.hourly_meter_means,
        exploration.temperature_profile,
        exploration.forecast_profile,
        usage.load_shapes,
        usage.additive_load_model,
        usage.temperature_response,
        usage.temperature_slopes,
        usage.energy_intensity_ranking,
    ),
    "Model inputs": (
        features.training_table,
        features.baseline_table,
        features.scoring_table,
        features.training_matrix,
        features.calendar_features,
        prepare.encode_primary_use,
        features.contiguous_folds,
        features.shuffled_folds,
    ),
    "The ensemble": (
        forecast.forecast_job,
        forecast.fit_fold_ensemble,
        forecast.full_training_job,
        forecast.score_with_saved_models,
        forecast.learning_curves,
        forecast.feature_importance,
        forecast.out_of_fold_predictions,
        forecast.forecast_intervals,
    ),
    "Baselines": (
        baseline.holdout_baseline_job,
        baseline.holdout_predictions,
        baseline.baseline_forecast,
        baseline.cleaning_ablation,
        baseline.rolling_backtest,
        promotion.retrain_and_promote_job,
        forecasts.mean_profile_forecast,
        forecasts.mean_model_holdout,
        comparison.compare_forecasters,
    ),
    "Tuning": (
        tuning.tuning_job,
        tuning.cross_validate,
        tuning.bayesian_search,
        tuning.tuned_forecast,
    ),
    "Forecast files": (
        forecast.export_forecast_file,
        forecasts.validate_forecast_file,
        forecasts.forecast_accuracy,
        forecasts.worst_forecast_series,
    ),
    "Streams": (
        exports.stream_reading_files,
        readings.stream_training_rows,
        readings.stream_site_hourly_means,
        readings.stream_stuck_meters,
        deliveries.stream_latest_readings,
        deliveries.stream_forecast_error,
        stream_weather_day_means,
        requests.stream_score_requests,
    ),
}

JOBS = {job.__name__: job for jobs in JOB_GROUPS.values() for job in jobs}
