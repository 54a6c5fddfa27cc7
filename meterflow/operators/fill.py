"""Impute nulls while preserving observed values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, expr, last

from meterflow.operators.joins import skew_join


def fill_nulls_from_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    sample: DataFrame | None = None,
) -> DataFrame:
    """Fill nulls in ``columns`` with values from ``lookup_df``, which must have at most one row per key."""
    fill_values = lookup_df.select(
        *keys, *[col(name).alias(f"_fill_{name}") for name in columns]
    )
    fill_exprs = {name: coalesce(name, f"_fill_{name}") for name in columns}
    return (
        skew_join(df, fill_values, keys, sample=sample)
        .withColumns(fill_exprs)
        .select(*df.columns)
    )


def forward_fill(
    df: DataFrame, columns: Sequence[str], groups: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Forward-fill each column with the last non-null value in its group.

    ``order`` lists columns from coarse to fine, such as day and time, that uniquely identify a row in its group.
    The ``order`` and ``groups`` columns must not contain nulls. Each window partition is a *block* of rows that
    share all but the finest ordering column. Values are propagated between blocks using one summary row per
    block, so no task has to hold a whole group.
    """
    return _fill_with_last_non_null(df, columns, groups, order, Window.currentRow)


def _fill_with_last_non_null(
    df: DataFrame,
    columns: Sequence[str],
    groups: Sequence[str],
    order: Sequence[str],
    frame_end: int,
) -> DataFrame:
    """Replace each value with the last non-null one up to ``frame_end``: the current (0) or previous (-1) row."""
    *coarse_cols, sort_col = order
    block_keys = [*groups, *coarse_cols]
    window = (
        Window.partitionBy(*block_keys)
        .orderBy(sort_col)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    block_filled = df.withColumns(
        {name: last(name, ignorenulls=True).over(window) for name in columns}
    )
    if not coarse_cols:
        return block_filled

    last_values = [
        expr(f"max_by({name}, if({name} IS NOT NULL, {sort_col}, null)) AS {name}")
        for name in columns
    ]
    carryover = _fill_with_last_non_null(
        df.groupBy(*block_keys).agg(*last_values), columns, groups, coarse_cols, -1
    )
    carryover = carryover.withColumnsRenamed(
        {name: f"_opening_{name}" for name in columns}
    )
    fill_exprs = {name: coalesce(name, f"_opening_{name}") for name in columns}
    return (
        block_filled.join(carryover, block_keys, "left")
        .withColumns(fill_exprs)
        .select(*df.columns)
    )
