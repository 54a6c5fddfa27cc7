"""Compare forecasting models against late-arriving actual readings."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count

from meterflow.functions.numeric import root_mean_square
from meterflow.jobs.baseline import baseline_forecast
from meterflow.jobs.forecast import score_with_saved_models
from meterflow.ml.capacity import run_within_capacity
from meterflow.ml.settings import FULL, Effort
from meterflow.operators.accuracy import join_forecasts_to_actuals
from meterflow.operators.cleaning import DEFAULT_CLEANING_RULES, CleaningRules
from meterflow.operators.folds import FoldConfig
from meterflow.operators.joins import skew_join
from meterflow.operators.reshape import union_with_source
from meterflow.operators.weather import EXPECTED_SITES
from meterflow.plans.forecasts import mean_profile_forecast
from meterflow.plans.quality import cold_start_requests
from meterflow.schemas import SERIES_KEY
from meterflow.sources.folders import materialize, resolve_output_folder, scratch_scope
from meterflow.sources.tables import publish, read_table, read_tables


@scratch_scope()
def compare_forecasters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    effort: Effort = FULL,
    folding: FoldConfig = FoldConfig(),
    rules: CleaningRules = DEFAULT_CLEANING_RULES,
    sites: Sequence[int] = EXPECTED_SITES,
) -> DataFrame:
    """Evaluate the ensemble, baseline and weekly profile on the same forecast requests that now have actuals.

    Validation within the training year says little about meters without history, so metrics are grouped
    by the ``status`` from ``cold_start_requests``. Reuses the ensemble under ``models`` if present, and
    writes ``forecaster_scores``.
    """
    folder = resolve_output_folder(spark, output_dir, "compare_forecasters")
    requests, late_readings = read_tables(
        spark, data_dir, "forecast_requests", "late_readings"
    )
    reading_count = read_table(spark, data_dir, "meter_readings").count()
    forecasters = {
        "ensemble": partial(
            score_with_saved_models,
            output_dir=folder,
            effort=effort,
            folding=folding,
            sites=sites,
        ),
        "baseline": partial(baseline_forecast, effort=effort, sites=sites),
        "weekly_profile": mean_profile_forecast,
    }

    def materialize_forecasts(forecaster):
        with scratch_scope() as materialize_result:
            return materialize_result(
                forecaster(spark, data_dir, rules=rules).select(
                    "row_id", "meter_reading"
                )
            )

    forecasts = run_within_capacity(
        spark,
        reading_count,
        [
            partial(materialize_forecasts, forecaster)
            for forecaster in forecasters.values()
        ],
    )
    statuses = materialize(
        cold_start_requests(spark, data_dir, rules=rules).select(*SERIES_KEY, "status")
    )
    forecasts_with_actuals = materialize(
        join_forecasts_to_actuals(
            union_with_source(dict(zip(forecasters, forecasts)), "forecaster"),
            requests,
            late_readings,
        )
    )
    scores = (
        skew_join(forecasts_with_actuals, statuses, SERIES_KEY)
        .groupBy("forecaster", "status")
        .agg(
            count("*").alias("n"),
            root_mean_square(col("log_error")).alias("rmsle"),
            avg("log_error").alias("log_bias"),
        )
    )
    return publish(scores, folder, "forecaster_scores")
