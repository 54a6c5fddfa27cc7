"""Read and write CSV files with headers, matching columns to declared schemas by name."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, isnan, lit, raise_error, when
from pyspark.sql.types import (
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from meterflow.functions.clock import TIME_FORMAT, format_time, try_parse_timestamp
from meterflow.sources.folders import safe_overwrite_writer

# Maps schema column names to CSV header names where they differ.
_HEADER_NAMES = {"ts": "timestamp"}

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV file, or a directory of files with the same header, using the given schema.

    Columns may appear in any order and extra columns are ignored. Empty fields and ``NaN`` become null. A
    missing column raises immediately; a malformed value or mismatched header fails when the data is scanned.
    """
    # Only string columns can contain newlines. Without any, disable multiLine so Spark can split large files.
    options = {
        **_CSV_OPTIONS,
        "multiLine": any(field.dataType == StringType() for field in schema),
    }
    header = spark.read.options(**options).csv(path).columns
    declared_types = {_header_name(field): field.dataType for field in schema}
    missing_columns = [name for name in declared_types if name not in header]
    if missing_columns:
        raise ValueError(
            f"{path} lacks the column(s) {', '.join(missing_columns)}; its header is {', '.join(header)}"
        )

    non_timestamp_types = {
        name: data_type
        for name, data_type in declared_types.items()
        if data_type != TimestampNTZType()
    }
    read_schema = StructType(
        [
            StructField(name, non_timestamp_types.get(name, StringType()))
            for name in header
        ]
    )
    raw_df = (
        spark.read.options(**options, mode="FAILFAST", enforceSchema=False)
        .schema(read_schema)
        .csv(path)
    )
    return raw_df.select(
        *[_parse_column(field, path).alias(field.name) for field in schema]
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write a directory of CSV files with headers, overwriting existing output. Round-trips with ``read_csv``."""
    formatted_df = df.select(
        *[_format_column(field).alias(_header_name(field)) for field in df.schema]
    )
    safe_overwrite_writer(formatted_df, path).options(
        **_CSV_OPTIONS, emptyValue=""
    ).csv(path)


def _header_name(field: StructField) -> str:
    return _HEADER_NAMES.get(field.name, field.name)


def _parse_column(field: StructField, path: str) -> Column:
    value = col(_header_name(field))
    if field.dataType == DoubleType():
        return when(~isnan(value), value)
    if field.dataType == TimestampNTZType():
        error_message = concat(
            lit(f"malformed time in {path}, expected {TIME_FORMAT}: "), value
        )
        return when(
            value.isNotNull(),
            coalesce(try_parse_timestamp(value), raise_error(error_message)),
        )
    return value


def _format_column(field: StructField) -> Column:
    value = col(f"`{field.name}`")
    return format_time(value) if field.dataType == TimestampNTZType() else value
