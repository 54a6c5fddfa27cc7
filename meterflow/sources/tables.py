"""Read and write named tables in a folder."""

import hashlib
from posixpath import join

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.types import StructType

from meterflow.schemas import SCHEMAS
from meterflow.sources.csv_files import read_csv
from meterflow.sources.folders import exists, safe_overwrite_writer

# Alternative file names commonly used for these tables.
_CSV_ALIASES = {
    "meter_readings": ("train.csv",),
    "buildings": ("building_metadata.csv",),
    "forecast_requests": ("test.csv",),
    "prior_forecasts": ("submission.csv",),
}
_NO_FILE_SPLIT_CONF = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
}


def table_path(folder: str, name: str) -> str:
    return join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema from ``<name>.parquet``, falling back to CSV with a header."""
    path = table_path(data_dir, name)
    schema = SCHEMAS[name]
    if exists(spark, path):
        # Select only the declared columns, because Spark appends partition columns to the supplied schema.
        return spark.read.schema(schema).parquet(path).select(*schema.names)
    return read_csv_table(spark, data_dir, name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_csv_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    for file_name in (f"{name}.csv", *_CSV_ALIASES.get(name, ())):
        if exists(spark, join(data_dir, file_name)):
            return read_csv(spark, join(data_dir, file_name), SCHEMAS[name])
    raise FileNotFoundError(f"found no table {name} in {data_dir}")


def read_forecasts(
    spark: SparkSession, data_dir: str, forecast_file: str | None
) -> DataFrame:
    """Read forecasts from the given CSV file, such as a job's output, defaulting to the ``prior_forecasts`` table."""
    if forecast_file:
        return read_csv(spark, forecast_file, SCHEMAS["prior_forecasts"])
    return read_table(spark, data_dir, "prior_forecasts")


def publish(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a DataFrame to ``<name>.parquet``, overwriting previous output, and read it back."""
    path = table_path(folder, name)
    safe_overwrite_writer(rows, path).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def read_by_file(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet with one partition per file. Uses a new session because file splitting is a session config."""
    read_session = spark.newSession()
    for key, value in (spark.conf.getAll | _NO_FILE_SPLIT_CONF).items():
        if read_session.conf.get(key, None) != value:
            read_session.conf.set(key, value)
    return read_session.read.schema(schema).parquet(path)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame. For a scan, this is based on file sizes."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def row_checksum(rows: DataFrame) -> Column:
    """Return a summable row hash. Doubles are cast to float to ignore nondeterministic rounding in averages."""
    stable_cols = [
        col(name).cast("float") if dtype == "double" else name
        for name, dtype in rows.dtypes
    ]
    return xxhash64(*stable_cols).cast("decimal(38, 0)")


def fingerprint(rows: DataFrame, *context: object) -> str:
    """Return a short hash of the rows, independent of their order, and the ``repr`` of the processing context."""
    checksum = rows.agg(F.sum(row_checksum(rows))).first()[0]
    return hashlib.sha256(repr((checksum, *context)).encode()).hexdigest()[:16]
