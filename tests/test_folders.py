from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import month

from meterflow.session import run_concurrently
from meterflow.sources import folders
from meterflow.sources.tables import publish, read_table
from meterflow.streaming.readings import stream_stuck_meters
from tests.made_up import at, make_df, collect_sorted


def make_mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    """Return a mock SparkSession whose SparkContext has no checkpoint directory set yet."""
    session = Mock()
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = checkpoint_dir
    return session


def test_shared_root_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.get_shared_root(make_mock_session("yarn", None))


def test_shared_root_is_set_as_spark_checkpoint_dir():
    session = make_mock_session("yarn", "hdfs:///shared")
    assert folders.get_shared_root(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_materialize_writes_under_shared_root(spark):
    materialized_df = folders.materialize(spark.range(3))
    assert collect_sorted(materialized_df) == [(0,), (1,), (2,)]
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )


def test_scratch_scope_deletes_only_files_materialized_in_scope(spark):
    unscoped_df = folders.materialize(spark.range(1))
    with folders.scratch_scope():
        (scoped_df,) = run_concurrently(
            spark, [lambda: folders.materialize(spark.range(1))]
        )
        assert scoped_df.count() == 1
    assert not any(folders.exists(spark, file) for file in scoped_df.inputFiles())
    assert unscoped_df.count() == 1


def test_default_output_folders_are_unique_and_under_shared_root(spark):
    first, second = (
        folders.resolve_output_folder(spark, None, "job") for _ in range(2)
    )
    assert first != second
    assert Path(first).is_relative_to(spark.conf.get("spark.checkpoint.dir"))


def test_write_text_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "notes" / "first")
    assert folders.read_text(spark, path) is None
    folders.write_text(spark, path, "größer")
    with pytest.raises(FileExistsError):
        folders.write_text(spark, path, "other")
    assert folders.read_text(spark, path) == "größer"
    assert folders.list_names(spark, str(tmp_path / "notes")) == ["first"]


@pytest.mark.parametrize(
    "foreign",
    ["report.parquet", "report.parquet/notes.txt", "report.parquet/partners.csv"],
)
def test_publish_does_not_overwrite_unmanaged_files(spark, tmp_path, foreign):
    (tmp_path / foreign).parent.mkdir(exist_ok=True)
    (tmp_path / foreign).write_text("kept")
    with pytest.raises(FileExistsError):
        publish(spark.range(1), str(tmp_path), "report")
    assert (tmp_path / foreign).read_text() == "kept"


def test_partitioned_input_is_read_with_only_schema_columns(spark, tmp_path):
    rows = [(7, 1, at("2016-01-01"), 0.0), (7, 2, at("2016-02-01"), 2.0)]
    readings_df = make_df(spark, "meter_readings", rows).withColumn("part", month("ts"))
    readings_df.write.partitionBy("part", "meter").parquet(
        str(tmp_path / "meter_readings.parquet")
    )
    assert collect_sorted(read_table(spark, str(tmp_path), "meter_readings")) == rows
    assert collect_sorted(
        stream_stuck_meters(spark, str(tmp_path)), "building_id", "meter"
    ) == [(7, 1), (7, 2)]
