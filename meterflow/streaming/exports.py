"""Streaming ingestion of raw meter export files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from meterflow.operators.export_lines import (
    ACCEPTED_SCHEMA,
    REJECTED_SCHEMA,
    select_accepted_lines,
    parse_exports,
    rejected,
)
from meterflow.session import cached
from meterflow.sources.folders import resolve_output_folder
from meterflow.sources.tables import table_path
from meterflow.streaming.runner import (
    AppendTable,
    Pace,
    checkpoint_path,
    follow_table,
    run,
)


def stream_reading_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = Pace()
) -> DataFrame:
    """Ingest new exports, appending valid lines to ``streamed_lines`` and invalid ones to ``streamed_quarantine``.

    Returns an ingestion summary for each file in ``streamed_files``, aggregated from those two tables.
    """
    folder = resolve_output_folder(spark, output_dir, "stream_reading_files")
    accepted_table = AppendTable(
        spark, table_path(folder, "streamed_lines"), ACCEPTED_SCHEMA
    )
    quarantine_table = AppendTable(
        spark, table_path(folder, "streamed_quarantine"), REJECTED_SCHEMA
    )
    files_table = AppendTable(
        spark, table_path(folder, "streamed_files"), "file_id bigint, file_name string"
    )

    def write_batch(batch_df, batch_id):
        with cached(parse_exports(batch_df)) as lines_df:
            accepted_table.append(batch_id, select_accepted_lines(lines_df))
            quarantine_table.append(batch_id, rejected(lines_df))
        files_table.append(batch_id, batch_df)

    stream_df = follow_table(spark, data_dir, "reading_files", pace)
    run(stream_df, write_batch, checkpoint_path(folder, "streamed_lines"), pace)

    accepted_by_file = accepted_table.read().groupBy("file_id")
    accepted_by_file = accepted_by_file.agg(
        count("*").alias("n_accepted"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    rejected_by_file = (
        quarantine_table.read().groupBy("file_id").agg(count("*").alias("n_rejected"))
    )
    summary_df = (
        files_table.read()
        .join(accepted_by_file, "file_id", "left")
        .join(rejected_by_file, "file_id", "left")
    )
    return summary_df.select(
        "file_id", "n_accepted", "n_rejected", "first_ts", "last_ts"
    ).fillna(0)
