"""DuckDB SQL equivalents of the jobs that parse raw meter exports."""

VALIDATED_LINES = r"""(
    WITH lines AS (
        SELECT file_id, file_name, unnest(range(1, len(texts) + 1))::INT AS line_no, unnest(texts) AS line_text
        FROM (SELECT *, regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n') AS texts
              FROM reading_files)
    ),
    split AS (
        SELECT *, [regexp_replace(trim(field, ' '), '(?s)^"(.*)"$', '\1') FOR field IN string_split(line_text, ',')]
                  AS fields
        FROM lines
    ),
    named AS (
        SELECT *, fields[list_position(header, 'building_id')] AS building_text,
               fields[list_position(header, 'meter')] AS meter_text,
               fields[list_position(header, 'timestamp')] AS time_text,
               fields[list_position(header, 'meter_reading')] AS reading_text,
               list_sort([name FOR name IN header IF name IN ('building_id', 'meter', 'timestamp', 'meter_reading')])
                   = ['building_id', 'meter', 'meter_reading', 'timestamp'] AS has_header
        FROM split JOIN (SELECT file_id, fields AS header FROM split WHERE line_no = 1) USING (file_id)
    )
    SELECT *, CASE
        WHEN NOT has_header THEN 'header'
        WHEN len(fields) <> len(header) THEN 'field_count'
        WHEN NOT (building_text SIMILAR TO '[0-9]{1,18}' AND meter_text SIMILAR TO '[0-9]{1,9}') THEN 'id'
        WHEN time_text LIKE '0000%' OR length(time_text) <> 19
            OR strftime(try_cast(time_text AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') IS DISTINCT FROM time_text
            THEN 'timestamp'
        WHEN reading_text IN ('', 'NaN') THEN NULL
        WHEN NOT reading_text SIMILAR TO '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'
            OR NOT coalesce(isfinite(try_cast(reading_text AS DOUBLE)), false) THEN 'reading'
        END AS reason
    FROM named
    WHERE line_text <> '' AND NOT (line_no = 1 AND has_header)
)"""

INGEST_READING_FILES = f"""
SELECT file_id, line_no, try_cast(building_text AS BIGINT) AS building_id, try_cast(meter_text AS INT) AS meter,
       try_cast(time_text AS TIMESTAMP) AS ts, try_cast(nullif(reading_text, 'NaN') AS DOUBLE) AS meter_reading
FROM {VALIDATED_LINES}
WHERE reason IS NULL
"""

QUARANTINE_READING_LINES = f"""
SELECT file_id, file_name, line_no, reason, line_text FROM {VALIDATED_LINES} WHERE reason IS NOT NULL
"""
