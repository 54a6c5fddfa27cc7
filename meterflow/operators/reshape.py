"""Helpers for reshaping and repartitioning DataFrames."""

import re
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    inline,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
)

from meterflow.session import get_shuffle_partitions

# Maps a column name to the named expressions to compute for that column.
ColumnExprBuilder = Callable[[str], Mapping[str, Column]]

TIE_BREAKER = "_tie"


def union_with_source(
    dfs_by_source: Mapping[object, DataFrame], source_col: str
) -> DataFrame:
    """Union DataFrames by column name, adding a leading column that identifies each row's source."""
    tagged_dfs = (
        df.select(lit(source).alias(source_col), "*")
        for source, df in dfs_by_source.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)


def unpivot_columns(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    name_col: str,
    build_exprs: ColumnExprBuilder,
) -> DataFrame:
    """Unpivot to one row per input row and column, with its name in ``name_col`` and values from ``build_exprs``."""
    return df.select(
        *keys, inline(_build_unpivot_array(columns, name_col, build_exprs))
    )


def summarize_columns(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    name_col: str,
    build_agg_exprs: ColumnExprBuilder,
) -> DataFrame:
    """Compute the same aggregates for several columns, returning one row per group and column (named in ``name_col``).

    Aggregates once in wide format and then unpivots, so only the aggregated rows are exploded.
    """
    wide_df = df.groupBy(*keys).agg(
        _build_unpivot_array(columns, name_col, build_agg_exprs).alias("_summaries")
    )
    return wide_df.select(*keys, inline("_summaries"))


def repartition_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` into a fixed number of partitions, ahead of a step that explodes rows.

    Otherwise, adaptive query execution sees only the small input and coalesces it into very few partitions.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def repartition_across_cores(df: DataFrame) -> DataFrame:
    """Repartition a stored table that has fewer input files than cores, ahead of an expensive per-row step."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if len(df.inputFiles()) < num_cores else df


def with_tie_breaker(df: DataFrame, in_file_order: bool = False) -> DataFrame:
    """Add the ``TIE_BREAKER`` column, if absent, so a shuffle can spread even identical rows across partitions.

    Values must be deterministic across task retries, or rows could be lost or duplicated. That rules out random
    numbers. Row position is deterministic if the rows have not been shuffled since they were read (``in_file_order``).
    Otherwise, each partition is sorted first, with floating-point columns last because their rounding may vary.
    """
    if TIE_BREAKER in df.columns:
        return df
    if not in_file_order:
        sorted_dtypes = sorted(
            df.dtypes, key=lambda column: bool(re.search("double|float", column[1]))
        )
        df = df.sortWithinPartitions(
            *[name for name, dtype in sorted_dtypes if "map<" not in dtype]
        )
    # Adjacent rows share a value so that they still compress well in the shuffle.
    return df.withColumn(TIE_BREAKER, shiftright(monotonically_increasing_id(), 8))


def _build_unpivot_array(
    columns: Sequence[str], name_col: str, build_exprs: ColumnExprBuilder
) -> Column:
    structs = [
        struct(
            lit(column).alias(name_col),
            *[expr.alias(name) for name, expr in build_exprs(column).items()]
        )
        for column in columns
    ]
    return array(*structs)
