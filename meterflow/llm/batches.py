"""Apply Python functions to the rows of each partition, using small Arrow batches to limit memory use."""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice, starmap

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

# Number of rows converted between Arrow and Python objects at a time.
CHUNK_ROWS = 256
# Spark's default limit suits narrow rows. Each task would buffer several copies of a text batch that large.
BATCH_BYTES = 4 * 2**20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``mapInArrow`` with small batches. Sets the session-wide batch size config unless it is already set."""
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    return df.mapInArrow(func, schema)


def map_partitions(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through a function from tuples to tuples. Array columns are passed as NumPy arrays."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches):
        results = iter(func(_iter_rows(batches)))
        while chunk := list(islice(results, CHUNK_ROWS)):
            columns = [
                pa.array(values, field.type)
                for values, field in zip(zip(*chunk), arrow_schema, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(columns, schema=arrow_schema)

    return map_batches(df, process_partition, spark_schema)


def map_rows(df: DataFrame, func: Callable[..., tuple], schema: str) -> DataFrame:
    """Map each row to one output row, passing its column values to ``func`` as positional arguments."""
    return map_partitions(df, lambda rows: starmap(func, rows), schema)


def make_row_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Wrap a row-wise Python function as an Arrow UDF."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def run(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            list(columns), names=list(map(str, range(len(columns))))
        )
        return pa.array(list(starmap(func, _iter_rows([batch]))), arrow_type)

    return arrow_udf(run, spark_type)


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, CHUNK_ROWS):
            yield from zip(
                *map(_column_to_list, batch.slice(start, CHUNK_ROWS).columns)
            )


def _column_to_list(column: pa.Array) -> list:
    if pa.types.is_list(column.type):
        return [entry.values.to_numpy() for entry in column]
    return column.to_pylist()
