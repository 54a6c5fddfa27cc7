"""DuckDB reference query for the export stream's ingestion summary after all files are processed."""

from meterflow.jobs.ingest_sql import VALIDATED_LINES

STREAM_READING_FILES = f"""
SELECT file_id, count(line_no) - count(reason) AS n_accepted, count(reason) AS n_rejected,
       min(try_cast(time_text AS TIMESTAMP)) FILTER (reason IS NULL) AS first_ts,
       max(try_cast(time_text AS TIMESTAMP)) FILTER (reason IS NULL) AS last_ts
FROM reading_files LEFT JOIN {VALIDATED_LINES} USING (file_id)
GROUP BY file_id
"""
