"""Deterministic, content-based salting that balances partitions and allows joins without reshuffling them."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    when,
    xxhash64,
)

from meterflow.operators.grouping import task_count
from meterflow.sources.folders import materialize
from meterflow.sources.tables import row_checksum

# Target rows per task, kept low because the joins that follow make the rows much wider.
DEALT_TASK_ROWS = 250_000
# Target rows per lot, far below the task size so that hash partitioning spreads lots evenly.
LOT_ROWS = 10_000
COPIES = "_copies"


@dataclass(frozen=True)
class Lots:
    """Salted partitioning on integer keys. A key has one *lot* (salt bucket), or several if it exceeds ``LOT_ROWS``."""

    keys: Sequence[str]
    tasks: int
    # ``_key_hash`` and lot count (``_lots``) of each salted key. At most one entry per ``LOT_ROWS`` input rows.
    split_keys: DataFrame

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> "Lots":
        """Build the partitioning from exact key counts, since a sample would depend on row order."""
        lot_counts = df.groupBy(_key_hash(keys)).agg(
            ceil(count("*") / LOT_ROWS).cast("int").alias("_lots")
        )
        num_tasks = task_count(df.sparkSession, df.count(), DEALT_TASK_ROWS)
        return cls(keys, num_tasks, materialize(lot_counts.filter("_lots > 1")))

    def in_shares(
        self, df: DataFrame, weights: Sequence[int], task_multiple: int
    ) -> Iterator[tuple[DataFrame, "Lots"]]:
        """Split ``df`` in proportion to ``weights``, keeping lots intact, and yield each split with its partitioning.

        Tasks are about the same size across splits, and each split's task count is a multiple of ``task_multiple``.
        """
        salted = self._placed(df)
        tasks_per_weight = task_multiple * math.ceil(
            self.tasks / task_multiple / sum(weights)
        )
        hash_bucket = pmod(xxhash64(*self.keys, "_lot"), lit(sum(weights)))
        for weight, end in zip(weights, accumulate(weights)):
            split_df = (
                salted.filter(hash_bucket.between(end - weight, end - 1)).drop("_lot")
                if len(weights) > 1
                else df
            )
            yield split_df, replace(self, tasks=weight * tasks_per_weight)

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition by the keys and ``_lot``, then deduplicate, storing each row's occurrence count in ``COPIES``."""
        salted = self._placed(df)
        partitioned_df = salted.repartition(self.tasks, *self.keys, "_lot")
        return partitioned_df.groupBy(*salted.columns).agg(count("*").alias(COPIES))

    def join(self, partitioned_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        """Left join on the keys, shuffling only ``lookup_df`` and sorting neither side.

        Each task holds its partition of ``lookup_df`` in memory, so the lookup should have about one row per left key.
        """
        all_lots = explode(expr("sequence(0, nvl(_lots, 1) - 1)")).alias("_lot")
        replicated = self._with_lots(lookup_df).select(*lookup_df.columns, all_lots)
        return partitioned_df.join(
            replicated.hint("shuffle_hash"), [*self.keys, "_lot"], "left"
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        salt = when(
            col("_lots") > 1, pmod(row_checksum(df).cast("bigint"), "_lots")
        ).otherwise(0)
        return self._with_lots(df).select(*df.columns, salt.cast("int").alias("_lot"))

    def _with_lots(self, df: DataFrame) -> DataFrame:
        return df.select("*", _key_hash(self.keys)).join(
            broadcast(self.split_keys), "_key_hash", "left"
        )


def _key_hash(keys: Sequence[str]) -> Column:
    return xxhash64(*[col(key).cast("bigint") for key in keys]).alias("_key_hash")
