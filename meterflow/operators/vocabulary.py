"""Ordinal encoding of column values as contiguous integer codes."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, octet_length, when
from pyspark.sql.types import StructType

from meterflow.operators.joins import skew_join
from meterflow.operators.ordering import number_rows
from meterflow.sources.folders import materialize, safe_overwrite_writer
from meterflow.sources.records import from_records

# Vocabularies within both limits are collected to the driver with a single top-k query (at most 40 MB).
# All others are sorted and materialized on the cluster.
SMALL_VOCABULARY_SIZE = 10_000
SHORT_VALUE_BYTES = 4_096


@dataclass(frozen=True)
class Vocabulary:
    """Mapping from each distinct non-null ``value`` to its ``code``: its 0-based rank, by code point for strings."""

    codes: DataFrame
    size: int

    @classmethod
    def fit(cls, df: DataFrame, input_col: str) -> "Vocabulary":
        distinct_values = (
            df.select(col(input_col).alias("value"))
            .filter(col("value").isNotNull())
            .distinct()
        )
        short_value = when(
            octet_length(col("value").cast("string")) <= SHORT_VALUE_BYTES, col("value")
        )
        head = (
            distinct_values.orderBy("value")
            .limit(SMALL_VOCABULARY_SIZE + 1)
            .select(short_value.alias("value"))
            .collect()
        )
        if len(head) > SMALL_VOCABULARY_SIZE or any(row.value is None for row in head):
            ranked, size = number_rows(distinct_values, ["value"], "code")
            return cls(
                materialize(ranked.select("value", col("code").cast("int"))), size
            )
        records = ({"value": row.value, "code": code} for code, row in enumerate(head))
        schema = (
            StructType()
            .add("value", distinct_values.schema["value"].dataType)
            .add("code", "integer")
        )
        return cls(from_records(df.sparkSession, records, schema), len(head))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Vocabulary":
        codes = spark.read.parquet(path)
        return cls(codes, codes.count())

    def save(self, path: str) -> None:
        safe_overwrite_writer(self.codes, path).parquet(path)

    def encode(self, df: DataFrame, input_col: str, output_col: str) -> DataFrame:
        """Encode ``input_col`` into ``output_col``. Unseen values get the code ``size``; nulls stay null."""
        codes = self.codes.select(
            col("value").alias(input_col), col("code").alias("_code")
        )
        code = when(col(input_col).isNotNull(), coalesce("_code", lit(self.size)))
        return (
            skew_join(df, codes, [input_col])
            .select(*df.columns, "_code")
            .withColumn(output_col, code)
            .drop("_code")
        )
