"""Ingest well-formed CSV tables and raw, possibly malformed meter exports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, count_if, isnull

from meterflow.operators.export_lines import (
    select_accepted_lines,
    parse_exports,
    rejected,
)
from meterflow.operators.reshape import union_with_source, summarize_columns
from meterflow.session import cached, run_concurrently
from meterflow.sources.folders import resolve_output_folder
from meterflow.sources.tables import publish, read_csv_table, read_table

CSV_INPUTS = (
    "meter_readings",
    "buildings",
    "weather_train",
    "weather_test",
    "forecast_requests",
    "prior_forecasts",
)

ACCEPTED_LINES = "accepted_lines"
QUARANTINE = "quarantine"


def load_csv_inputs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert the six CSV inputs to typed Parquet tables, which downstream jobs read much faster.

    Returns row, null and distinct counts for every output column, for reconciliation with the source.
    All headers are validated before anything is written.
    """
    input_dfs = run_concurrently(
        spark, [partial(read_csv_table, spark, data_dir, name) for name in CSV_INPUTS]
    )
    folder = resolve_output_folder(spark, output_dir, "load_csv_inputs")
    published_dfs = run_concurrently(
        spark,
        [partial(publish, df, folder, name) for name, df in zip(CSV_INPUTS, input_dfs)],
    )

    def build_column_stats(column):
        return {
            "n_rows": count("*"),
            "n_null": count_if(isnull(column)),
            "n_distinct": count_distinct(column),
        }

    summaries = [
        summarize_columns(df, [], df.columns, "column_name", build_column_stats)
        for df in published_dfs
    ]
    return union_with_source(dict(zip(CSV_INPUTS, summaries)), "table_name")


def ingest_reading_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw meter exports, write invalid lines to ``quarantine``, and write and return ``accepted_lines``.

    Each file is parsed using its own header. Malformed lines or files never fail the job.
    """
    folder = resolve_output_folder(spark, output_dir, "ingest_reading_files")
    with cached(parse_exports(read_table(spark, data_dir, "reading_files"))) as lines:
        publish(rejected(lines), folder, QUARANTINE)
        return publish(select_accepted_lines(lines), folder, ACCEPTED_LINES)


def quarantine_reading_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return ``quarantine``: every invalid export line, with a rejection reason for the data provider."""
    lines = parse_exports(read_table(spark, data_dir, "reading_files"))
    return publish(
        rejected(lines),
        resolve_output_folder(spark, output_dir, "quarantine_reading_lines"),
        QUARANTINE,
    )
