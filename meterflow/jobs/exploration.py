"""Write the exploration reports as tables for downstream charting tools."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from meterflow.functions.numeric import total
from meterflow.operators.cleaning import DEFAULT_CLEANING_RULES, CleaningRules
from meterflow.operators.reshape import union_with_source
from meterflow.plans.exploration import (
    cutoff_histograms,
    forecast_profile,
    outlier_impact,
    temperature_profile,
)
from meterflow.session import run_concurrently
from meterflow.sources.folders import resolve_output_folder, scratch_scope
from meterflow.sources.tables import publish


@scratch_scope()
def exploration_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    forecast_file: str | None = None,
    rules: CleaningRules = DEFAULT_CLEANING_RULES,
) -> DataFrame:
    """Write the four exploration reports as tables, and return row, empty-row and value counts for each."""
    folder = resolve_output_folder(spark, output_dir, "exploration_job")
    reports = {
        "cutoff_histograms": partial(cutoff_histograms, rules=rules),
        "outlier_impact": partial(outlier_impact, rules=rules),
        "temperature_profile": temperature_profile,
        "forecast_profile": partial(
            forecast_profile, forecast_file=forecast_file, rules=rules
        ),
    }

    def publish_and_summarize(name):
        return publish(reports[name](spark, data_dir), folder, name).agg(
            count("*").alias("n_rows"),
            count_if(col("n") == 0).alias("n_empty"),
            total("n").alias("n_values"),
        )

    summaries = run_concurrently(
        spark, [partial(publish_and_summarize, name) for name in reports]
    )
    return union_with_source(dict(zip(reports, summaries)), "report")
