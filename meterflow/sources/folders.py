"""Utilities for paths and small text files on the cluster's shared file system."""

import logging
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from posixpath import join

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

log = logging.getLogger(__name__)


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which Spark's own checkpoints then use as well.

    Only a single-machine session may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="meterflow-"))
    return configured_dir or sc.getCheckpointDir()


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path for the job under the shared root."""
    folder = output_dir or join(
        get_shared_root(spark), "meterflow", f"{job_name}-{uuid.uuid4().hex}"
    )
    log.info("%s writes to %s", job_name, folder)
    return folder


class ScratchFolder:
    """A uniquely named scratch folder. The library only deletes data it wrote to such a folder in the same run."""

    def __init__(self, spark: SparkSession, parent_dir: str):
        self.path = join(parent_dir, f"scratch-{uuid.uuid4().hex}")
        self._files, self._location = _get_filesystem_and_path(spark, self.path)

    def remove(self) -> None:
        self._files.delete(self._location, True)

    def remove_on_exit(self) -> None:
        self._files.deleteOnExit(self._location)


class PartitionSwapper:
    """Replaces a table's partition folders by renaming staged ones into place."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._path = _get_hadoop_path_class(spark)
        self._files, _ = _get_filesystem_and_path(spark, folder)
        self._written_by_this_run = {}

    def replace(
        self, names: Sequence[str], source_dir: str, archive_dir: str, is_new: bool
    ) -> None:
        """Move the named partitions from ``source_dir`` into the table; ``is_new`` means this run wrote them.

        Existing files written earlier in this run are deleted. Any other existing data is moved to ``archive_dir``.
        To resume after an interruption, call this again with the partitions remaining in ``source_dir``.
        """
        existing_names = set(list_names(self._spark, self._folder))
        for name in names:
            target = self._path(self._folder, name)
            if name in existing_names and not self._remove_own(name, target):
                self._files.mkdirs(self._path(archive_dir))
                self._rename(target, self._path(archive_dir, name))
            self._rename(self._path(source_dir, name), target)
            if is_new:
                self._written_by_this_run[name] = self._files.listStatus(target)

    def _remove_own(self, name: str, partition_path) -> bool:
        """Delete the files this run wrote to the partition, and return whether its folder was deleted too."""
        if name not in self._written_by_this_run:
            return False
        for file_status in self._written_by_this_run.pop(name):
            self._files.delete(file_status.getPath(), False)
        return not len(self._files.listStatus(partition_path)) and self._files.delete(
            partition_path, False
        )

    def _rename(self, source, target) -> None:
        if not self._files.rename(source, target):
            raise OSError(f"could not move {source.toString()} to {target.toString()}")


_scratch_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet under the shared root and read it back.

    The result survives executor loss, has no lineage to recompute, and has accurate size statistics, so
    Spark can tell whether it is safe to broadcast. The files are deleted when the enclosing ``scratch_scope``
    exits, or at application exit if there is no scope.
    """
    with scratch_folder(rows.sparkSession) as path:
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new scratch path under the shared root, with the same lifetime as a materialized table."""
    scratch = ScratchFolder(spark, join(get_shared_root(spark), "meterflow"))
    yield scratch.path
    if scope := _scratch_scope.get():
        scope.callback(scratch.remove)
    else:
        scratch.remove_on_exit()


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete the data materialized in a block or decorated job. Its result must not depend on that data.

    Yields a function that materializes a DataFrame in the outer scope, so that it outlives the block.
    """
    materialize_in_outer_scope = partial(copy_context().run, materialize)
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_scratch_scope.reset, _scratch_scope.set(cleanup_stack))
        yield materialize_in_outer_scope


def safe_overwrite_writer(rows: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, or raise if ``path`` contains anything other than previous output."""
    fs, hadoop_path = _get_filesystem_and_path(rows.sparkSession, path)
    # Match names that do not start with '_', '.' or 'part-'.
    _, unexpected_glob = _get_filesystem_and_path(
        rows.sparkSession,
        join(glob_escape(path), "{[^p_.],p[^a],pa[^r],par[^t],part[^-]}*"),
    )
    if fs.isFile(hadoop_path) or fs.globStatus(unexpected_glob):
        raise FileExistsError(f"{path} is not the output of an earlier run")
    return rows.write.mode("overwrite")


def glob_escape(path: str) -> str:
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Raise ``FileExistsError`` if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    _, temp_path = _get_filesystem_and_path(
        spark, join(hadoop_path.getParent().toString(), f".draft-{uuid.uuid4().hex}")
    )
    stream = fs.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, excluding dotfiles, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (entry.getPath().getName() for entry in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith("."))


def _get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path``, which support local, HDFS and object-store paths."""
    hadoop_path = _get_hadoop_path_class(spark)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _get_hadoop_path_class(spark: SparkSession):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")
