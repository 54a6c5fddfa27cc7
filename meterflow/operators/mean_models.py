"""Historical mean forecasts, used as a fallback and as the baseline for tree-based models."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from meterflow.operators.joins import sample_keys, skew_join
from meterflow.sources.folders import materialize


def with_mean_label(
    df: DataFrame, history: DataFrame, grouping_levels: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add the mean ``label`` from the most specific grouping level that has history for each row.

    ``grouping_levels`` maps level names to join keys, each a subset of the previous level's. The final fallback is
    the global mean ('all'). Adds ``basis``, ``n_history`` and ``mean_label``: null, 0 and null if history is empty.
    History is scanned once, since each level is rolled up from the previous one.
    """
    totals = history.withColumns({"n": lit(1), "total": col("label")})
    agg_exprs = F.sum("n").alias("n"), F.sum("total").alias("total")
    sample, joined = sample_keys(df), df
    for level, keys in grouping_levels.items():
        totals = materialize(totals.groupBy(*keys).agg(*agg_exprs))
        candidate = _mean_candidate(level, col("n"), col("total")).alias(f"_{level}")
        joined = skew_join(joined, totals.select(*keys, candidate), keys, sample=sample)

    candidates = [col(f"_{level}") for level in grouping_levels]
    global_totals = totals.agg(*agg_exprs).first()
    if global_totals.n:
        candidates.append(
            _mean_candidate(
                "all", lit(global_totals.n).cast("bigint"), lit(global_totals.total)
            )
        )
    return (
        joined.withColumn("_best", coalesce(*candidates))
        .select(*df.columns, "_best.*")
        .fillna({"n_history": 0})
    )


def _mean_candidate(level, count, total):
    return struct(
        lit(level).alias("basis"),
        count.alias("n_history"),
        (total / count).alias("mean_label"),
    )
