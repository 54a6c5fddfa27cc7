"""An additive model of log energy use, fitted by backfitting (Hastie and Tibshirani, 1990).

Each factor's effects are updated in turn to the mean partial residual. The updates depend only on label totals
and co-occurrence counts, so the readings are aggregated into two tables up front and never rescanned:

- *profiles*: one row per building and meter type, with counts for each month, weekday and hour. The table is
  materialized, and building and meter effects are grouped aggregates over it, so they scale to any cardinality;
- *cells*: one row per combination of month, weekday and hour, so at most 2,016 rows.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    expr,
    lit,
    month,
    posexplode,
    zip_with,
)

from meterflow.functions.clock import hour_and_weekday_columns
from meterflow.operators.joins import skew_join
from meterflow.schemas import SERIES_KEY
from meterflow.sources.folders import materialize
from meterflow.sources.records import from_records

CALENDAR_FACTORS = ("month", "weekday", "hour")

_RESULT_SCHEMA = "factor string, factor_value bigint, n bigint, effect double"


def fit_additive_effects(history: DataFrame, num_iterations: int) -> DataFrame:
    """Fit the 'base' mean of ``label`` and the ``effect`` of each building, meter type, month, weekday and hour."""
    if num_iterations < 1:
        raise ValueError("backfitting needs at least one sweep")
    spark = history.sparkSession
    df = history.withColumns(
        {"month": month("ts"), **hour_and_weekday_columns(col("ts"))}
    )
    calendar = _CalendarEffects(df)
    if not calendar.levels:
        return from_records(spark, [], _RESULT_SCHEMA)

    profiles = materialize(_aggregate_series(df, calendar.levels))
    meters = from_records(spark, [], "meter int, effect double")
    for _ in range(num_iterations):
        series = _with_building_effects(profiles, meters, calendar)
        meters = materialize(_compute_meter_effects(series, len(calendar.levels)))
        by_level = (
            meters.select(posexplode("explained").alias("level", "part"))
            .groupBy("level")
            .sum("part")
        )
        calendar.refit(
            np.array([explained for _, explained in sorted(by_level.collect())])
        )

    summary = [
        {
            "factor": "base",
            "factor_value": 0,
            "n": calendar.row_count,
            "effect": calendar.base,
        }
    ]
    summary += [
        {**level, "effect": effect}
        for level, effect in zip(calendar.levels, calendar.effects)
    ]
    buildings = series.groupBy("building_id").agg(F.sum("n"), F.max("building_effect"))
    return (
        from_records(spark, summary, _RESULT_SCHEMA)
        .union(meters.select(lit("meter"), "meter", "n", "effect"))
        .union(buildings.select(lit("building"), "*"))
    )


class _CalendarEffects:
    """Cell counts and current effect estimates for the calendar factors. A *level* is one value of a factor."""

    def __init__(self, df: DataFrame):
        cells = (
            df.groupBy(*CALENDAR_FACTORS)
            .agg(F.count("*").alias("n"), F.sum("label").alias("total"))
            .toArrow()
        )
        self._n = cells["n"].to_numpy()
        self._total = cells["total"].to_numpy()
        self.row_count = int(self._n.sum())
        self.base = float(self._total.sum() / max(self.row_count, 1))

        self.levels, self._cell_levels = [], []
        for factor in CALENDAR_FACTORS:
            values, indices = np.unique(cells[factor].to_numpy(), return_inverse=True)
            self._cell_levels.append(indices + len(self.levels))
            for value, n in zip(values, np.bincount(indices, self._n)):
                self.levels.append(
                    {"factor": factor, "factor_value": int(value), "n": int(n)}
                )
        self.effects = np.zeros(len(self.levels))

    def refit(self, explained_by_series: np.ndarray) -> None:
        """Update each calendar factor in turn, given the building and meter effects summed over each level's rows."""
        for levels in self._cell_levels:
            level_ids = np.unique(levels)
            self.effects[level_ids] = 0.0
            fitted = self.base + sum(
                self.effects[indices] for indices in self._cell_levels
            )
            residual = (
                np.bincount(levels, self._total - self._n * fitted)[level_ids]
                - explained_by_series[level_ids]
            )
            self.effects[level_ids] = residual / np.bincount(levels, self._n)[level_ids]

    def unexplained(self) -> Column:
        """Return a profile's label total minus the base mean and calendar effects summed over its rows."""
        per_level = zip_with(
            "counts", lit(self.effects), lambda count, effect: count * effect
        )
        explained = aggregate(per_level, lit(0.0), lambda acc, x: acc + x)
        return col("total") - explained - col("n") * self.base


def _aggregate_series(df: DataFrame, levels: list[dict]) -> DataFrame:
    """Compute the row count ``n``, label ``total`` and per-level ``counts`` for each building and meter type."""
    counts_sql = ", ".join(
        "count_if({factor} = {factor_value})".format(**level) for level in levels
    )
    aggs = (
        F.count("*").alias("n"),
        F.sum("label").alias("total"),
        expr(f"array({counts_sql})").alias("counts"),
    )
    return df.groupBy(*SERIES_KEY).agg(*aggs)


def _with_building_effects(
    profiles: DataFrame, meters: DataFrame, calendar: _CalendarEffects
) -> DataFrame:
    """Add ``unexplained`` and ``building_effect``. Each window partition has only one row per meter type."""
    building_window = Window.partitionBy("building_id")
    residual = col("unexplained") - col("n") * coalesce("effect", lit(0.0))
    return (
        skew_join(
            profiles, meters.select("meter", "effect"), ["meter"], in_file_order=True
        )
        .withColumn("unexplained", calendar.unexplained())
        .withColumn(
            "building_effect",
            F.sum(residual).over(building_window) / F.sum("n").over(building_window),
        )
        .drop("effect")
    )


def _compute_meter_effects(series: DataFrame, num_levels: int) -> DataFrame:
    """Compute each meter type's ``n``, ``effect`` and ``explained`` (meter and building effects summed per level)."""
    effect = "sum(unexplained - n * building_effect) / sum(n)"
    explained = ", ".join(
        f"sum(counts[{i}] * building_effect) + sum(counts[{i}]) * {effect}"
        for i in range(num_levels)
    )
    return series.groupBy("meter").agg(
        F.sum("n").alias("n"),
        expr(effect).alias("effect"),
        expr(f"array({explained})").alias("explained"),
    )
