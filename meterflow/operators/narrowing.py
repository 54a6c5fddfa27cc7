"""Profile numeric columns and downcast each to the smallest type that fits its range."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, create_map, lit, when

from meterflow.operators.reshape import summarize_columns
from meterflow.sources.records import from_records

# Bytes per value.
TYPE_BYTE_WIDTHS = {
    "tinyint": 1,
    "smallint": 2,
    "int": 4,
    "bigint": 8,
    "float": 4,
    "double": 8,
}
_FLOATING_POINT_TYPES = ("float", "double")
_FLOAT32_MAX = float(np.finfo(np.float32).max)


@dataclass(frozen=True)
class DowncastResult:
    rows: DataFrame
    report: DataFrame


def compute_numeric_ranges(df: DataFrame) -> DataFrame:
    """Return one row per numeric column with its type, row count, null count, min and max, in a single scan."""
    numeric_types = {
        name: dtype for name, dtype in df.dtypes if dtype in TYPE_BYTE_WIDTHS
    }

    def build_stat_exprs(column):
        return {
            "old_type": lit(numeric_types[column]),
            "n_rows": count("*"),
            "n_null": count("*") - count(column),
            "min_value": F.min(column).cast("double"),
            "max_value": F.max(column).cast("double"),
        }

    return summarize_columns(
        df, [], list(numeric_types), "column_name", build_stat_exprs
    )


def plan_downcasts(ranges: DataFrame) -> DataFrame:
    """Pick the smallest type that strictly contains each range from ``compute_numeric_ranges`` and report savings."""
    old_width = _width("old_type")
    new_width = _width("new_type")
    return ranges.withColumn("new_type", _smallest_type()).select(
        *[
            name
            for name in ranges.columns
            if name not in ("n_rows", "n_null", "min_value", "max_value")
        ],
        "new_type",
        (col("n_rows") * old_width).alias("bytes_before"),
        (col("n_rows") * new_width).alias("bytes_after"),
        (100 * (1 - new_width / old_width)).alias("pct_saved"),
    )


def downcast_numeric_columns(
    df: DataFrame, ranges: DataFrame | None = None
) -> DowncastResult:
    """Cast numeric columns to the types chosen by ``plan_downcasts``. Doubles lose precision; integers never do.

    Pass precomputed ``ranges`` if they are cheaper to obtain than evaluating ``df`` twice.
    """
    plan = plan_downcasts(compute_numeric_ranges(df) if ranges is None else ranges)
    plan_records = [row.asDict() for row in plan.collect()]
    casts = {
        record["column_name"]: col(record["column_name"]).cast(record["new_type"])
        for record in plan_records
    }
    return DowncastResult(
        df.withColumns(casts), from_records(df.sparkSession, plan_records, plan.schema)
    )


def _smallest_type() -> Column:
    def is_within_bounds(lower, upper):
        return (col("min_value") > lower) & (col("max_value") < upper)

    is_floating_point = col("old_type").isin(*_FLOATING_POINT_TYPES)
    target_type = when(
        is_floating_point & is_within_bounds(-_FLOAT32_MAX, _FLOAT32_MAX), "float"
    )
    for dtype in ("tinyint", "smallint", "int"):
        limit = 1 << (8 * TYPE_BYTE_WIDTHS[dtype] - 1)
        target_type = target_type.when(
            ~is_floating_point & is_within_bounds(-limit, limit - 1), dtype
        )
    return target_type.otherwise(col("old_type"))


def _width(type_col: str) -> Column:
    return create_map(
        *[lit(item) for pair in TYPE_BYTE_WIDTHS.items() for item in pair]
    )[col(type_col)]
