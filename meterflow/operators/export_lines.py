"""Parse raw meter exports, where each file has its own header and any line may be malformed.

Spark's CSV reader applies one schema to all files and cannot report the file and line number of a rejected record.
Senders need that information, so the exports are parsed with string expressions instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    explode,
    get,
    length,
    lit,
    posexplode,
    replace,
    sequence,
    size,
    sort_array,
    split,
    substr,
    transform,
    trim,
    when,
)

from meterflow.functions.clock import try_parse_timestamp
from meterflow.operators.reshape import repartition_by_keys
from meterflow.schemas import READING_COLUMNS

HEADER_NAMES = ("building_id", "meter", "timestamp", "meter_reading")
LINES_PER_CHUNK = 500

ACCEPTED_SCHEMA = "file_id bigint, line_no int, building_id bigint, meter int, ts timestamp_ntz, meter_reading double"
REJECTED_SCHEMA = (
    "file_id bigint, file_name string, line_no int, reason string, line_text string"
)

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_DECIMAL_PATTERN = r"\A[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z"


def parse_exports(files: DataFrame) -> DataFrame:
    """Parse each non-empty line into typed values or a rejection ``reason``, skipping valid headers.

    The reason is the first failed check, in order: 'header', 'field_count', 'id', 'timestamp', 'reading'.
    """
    lines = _lines(files).withColumn("_fields", split("line_text", ","))
    lines = lines.withColumns(
        {
            name: _trim_and_unquote(get("_fields", col(f"_at_{name}") - 1))
            for name in HEADER_NAMES
        }
    ).withColumnRenamed("meter_reading", "_reading")

    raw_reading = col("_reading")
    parsed_reading = when(
        raw_reading.rlike(_DECIMAL_PATTERN), raw_reading.try_cast("double")
    )
    typed = lines.withColumns(
        {
            "building_id": _parse_unsigned_int("building_id", 18, "bigint"),
            "meter": _parse_unsigned_int("meter", 9, "int"),
            "ts": try_parse_timestamp(col("timestamp")),
            "meter_reading": when(F.abs(parsed_reading) < float("inf"), parsed_reading),
        }
    )
    reason = (
        when(~col("_has_header"), "header")
        .when(size("_fields") != col("_width"), "field_count")
        .when(col("building_id").isNull() | col("meter").isNull(), "id")
        .when(col("ts").isNull(), "timestamp")
        .when(col("meter_reading").isNull() & ~raw_reading.isin("", "NaN"), "reading")
    )
    # The explode blocks predicate pushdown; without it, filtering on the reason would parse every line again.
    exploded_reason = explode(array(reason)).alias("reason")
    return typed.select(
        "file_id",
        "file_name",
        "line_no",
        exploded_reason,
        "line_text",
        *READING_COLUMNS,
    )


def select_accepted_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(col("reason").isNull()).select(
        "file_id", "line_no", *READING_COLUMNS
    )


def rejected(parsed: DataFrame) -> DataFrame:
    return parsed.filter(col("reason").isNotNull()).select(
        "file_id", "file_name", "line_no", "reason", "line_text"
    )


def _lines(files: DataFrame) -> DataFrame:
    """Split files into numbered lines, each annotated with the column layout from its file's header.

    Lines are repartitioned in chunks so that a single large file is parsed by many tasks.
    """
    text = col("csv_text")
    text = when(text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)
    with_lines = files.withColumn(
        "_lines", split(replace(text, lit("\r\n"), lit("\n")), "\n")
    )
    with_header = with_lines.withColumn(
        "_header", transform(split(get("_lines", 0), ","), _trim_and_unquote)
    )

    required = F.filter("_header", lambda name: name.isin(*HEADER_NAMES))
    layout = {
        "_has_header": sort_array(required) == lit(sorted(HEADER_NAMES)),
        "_width": size("_header"),
        **{
            f"_at_{name}": array_position("_header", name).cast("int")
            for name in HEADER_NAMES
        },
    }
    chunks = transform(
        sequence(lit(1), size("_lines"), lit(LINES_PER_CHUNK)),
        lambda start: F.slice("_lines", start, LINES_PER_CHUNK),
    )
    chunked = with_header.withColumns(layout).select(
        "file_id", "file_name", *layout, posexplode(chunks).alias("_chunk_no", "_chunk")
    )
    return (
        repartition_by_keys(chunked, ["file_id", "_chunk_no"])
        .select("*", posexplode("_chunk").alias("_offset", "line_text"))
        .withColumn("line_no", col("_chunk_no") * LINES_PER_CHUNK + col("_offset") + 1)
        .filter(
            (col("line_text") != "") & ~(col("_has_header") & (col("line_no") == 1))
        )
    )


def _trim_and_unquote(field: Column) -> Column:
    """Trim surrounding spaces, then strip one pair of enclosing double quotes."""
    trimmed = trim(field)
    return when(
        trimmed.like('"%"'), substr(trimmed, lit(2), length(trimmed) - 2)
    ).otherwise(trimmed)


def _parse_unsigned_int(column: str, max_digits: int, data_type: str) -> Column:
    return when(
        col(column).rlike(rf"\A\d{{1,{max_digits}}}\z"), col(column).try_cast(data_type)
    )
