"""A partitioned Parquet table with exactly-once merges, keyed by batch ID."""

from collections.abc import Callable
from contextlib import nullcontext
from dataclasses import dataclass
from posixpath import join

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, shiftright, xxhash64
from pyspark.sql.types import StructType

from meterflow.functions.clock import day_of, month_of
from meterflow.session import cached
from meterflow.sources.folders import (
    PartitionSwapper,
    ScratchFolder,
    list_names,
    read_text,
    scratch_scope,
    write_text,
)
from meterflow.sources.records import from_records

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

_PERIODS = {"month": month_of, "day": day_of}
_MARKERS = "_merges"
_PARTITIONING = "partitioning"


@dataclass(frozen=True)
class Partitioning:
    """A table's date or integer partition column. Merges rewrite whole partitions, so keep them small."""

    name: str
    value: Column

    @classmethod
    def by_period(cls, column: str, period: str) -> "Partitioning":
        """Partition by the 'month' or 'day' of a timestamp or date column."""
        if period not in _PERIODS:
            raise ValueError(
                f"cannot partition by {period}; choose {' or '.join(_PERIODS)}"
            )
        return cls(f"{column}_{period}", _PERIODS[period](col(column)))

    @classmethod
    def by_value(cls, column: str) -> "Partitioning":
        return cls(f"{column}_value", col(column))

    @classmethod
    def by_block(cls, column: str) -> "Partitioning":
        """Hash blocks of 256 consecutive IDs, which tend to arrive together, into at most 4,096 partitions."""
        return cls(f"{column}_block", pmod(xxhash64(shiftright(column, 8)), lit(4096)))


class MergeTable:
    """A single-writer Parquet table that can recover from an interruption at any point.

    A merge reads only the partitions affected by its batch, writes them once to a staging folder, and renames
    them into place. Marker files in ``_merges`` record when a batch is staged and when it is committed, and
    opening the table completes any interrupted commit. Replaced partitions written by an earlier run are not
    deleted: they are archived in ``_replaced/<batch_id>``, which no job reads.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partitioning: Partitioning,
    ):
        self._spark = spark
        self._path = path
        self._partitioning = partitioning
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._check_partitioning()
        self._partitions = PartitionSwapper(spark, path)

        markers = list_names(spark, self._marker(""))
        self.batches = {
            name.removesuffix(".done") for name in markers if name.endswith(".done")
        }
        staged_batches = {
            name.removesuffix(".staged") for name in markers if name.endswith(".staged")
        }
        for batch_id in staged_batches - self.batches:
            self._publish(
                batch_id,
                read_text(spark, self._marker(f"{batch_id}.staged")),
                is_new=False,
            )

    @classmethod
    def by_time(
        cls,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        column: str,
        period: str | None = None,
    ) -> "MergeTable":
        """Open a table that is partitioned by the 'month' or 'day' of a column.

        ``period`` defaults to the existing table's period, or to 'day' for a new table.
        """
        if period is None:
            stored_partition_col = read_text(spark, join(path, _MARKERS, _PARTITIONING))
            period = (
                stored_partition_col.removeprefix(f"{column}_")
                if stored_partition_col
                else "day"
            )
        return cls(spark, path, schema, Partitioning.by_period(column, period))

    def read(self, touched_by: DataFrame | None = None) -> DataFrame:
        """Read the table. If ``touched_by`` is given, read only the partitions that its rows belong to."""
        folders = self._folders(touched_by) if self.batches else []
        if not folders:
            return from_records(self._spark, [], self._schema)
        return self._read_files(*folders).select(*self._schema.names)

    def merge(
        self, batch_id: str | int, changes_df: DataFrame, merge_fn: MergeFunction
    ) -> None:
        """Overwrite the affected partitions with ``merge_fn(existing_df, changes_df)``, skipping committed batches.

        ``merge_fn`` must return at least one row for each affected partition, and no rows for any other.
        """
        batch_id = str(batch_id)
        if batch_id in self.batches:
            return
        partition_col = self._partitioning.name
        staging = ScratchFolder(self._spark, join(self._path, "_staging"))
        with scratch_scope(), cached(changes_df) if self.batches else nullcontext():
            merged_df = merge_fn(self.read(touched_by=changes_df), changes_df)
            # Rebalancing coalesces small partitions into few files and splits large ones across many tasks.
            rebalanced_df = merged_df.select(
                *self._schema.names, self._partitioning.value.alias(partition_col)
            ).hint("rebalance", partition_col)
            rebalanced_df.write.partitionBy(partition_col).parquet(staging.path)
        write_text(self._spark, self._marker(f"{batch_id}.staged"), staging.path)
        self._publish(batch_id, staging.path, is_new=True)
        staging.remove()

    def _publish(self, batch_id: str, staging_dir: str, is_new: bool) -> None:
        names = [
            name
            for name in list_names(self._spark, staging_dir)
            if name.startswith(f"{self._partitioning.name}=")
        ]
        self._partitions.replace(
            names, staging_dir, join(self._path, "_replaced", batch_id), is_new
        )
        write_text(self._spark, self._marker(f"{batch_id}.done"), "")
        self.batches.add(batch_id)

    def _check_partitioning(self) -> None:
        stored_partition_col = read_text(self._spark, self._marker(_PARTITIONING))
        if stored_partition_col is None:
            if set(list_names(self._spark, self._path)) - {_MARKERS}:
                raise FileExistsError(
                    f"{self._path} is not a table that an earlier run merged into"
                )
            write_text(
                self._spark, self._marker(_PARTITIONING), self._partitioning.name
            )
        elif stored_partition_col != self._partitioning.name:
            raise ValueError(
                f"{self._path} is partitioned by {stored_partition_col}, not by {self._partitioning.name}"
            )

    def _folders(self, touched_by: DataFrame | None) -> list[str]:
        """Return the paths to read. Unlike a filter, explicit paths avoid listing files in unaffected partitions."""
        if touched_by is None:
            return [self._path]
        partition_values = [
            row[0]
            for row in touched_by.select(self._partitioning.value).distinct().collect()
        ]
        if None in partition_values:
            raise ValueError(
                f"cannot merge rows whose {self._partitioning.name} is null"
            )
        affected_partitions = {
            f"{self._partitioning.name}={value}" for value in partition_values
        }
        return [
            join(self._path, name)
            for name in list_names(self._spark, self._path)
            if name in affected_partitions
        ]

    def _read_files(self, *folders: str) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(*folders)

    def _marker(self, name: str) -> str:
        return join(self._path, _MARKERS, name)
