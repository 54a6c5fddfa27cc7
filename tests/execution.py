"""Test helpers for configuring and inspecting Spark execution."""

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import replace

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from meterflow.ml.settings import QUICK

INJECTED_FAILURE_MESSAGE = "stopped on purpose"

# Two rounds are enough to exercise boosting. Trials need five, so their settings are unchanged.
TWO_ROUND_SETTINGS = replace(
    QUICK,
    ensemble=replace(QUICK.ensemble, max_rounds=2),
    baseline=replace(QUICK.baseline, max_rounds=2),
)


@contextmanager
def configured(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    original_value = spark.conf.get(setting)
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.set(setting, original_value)


def disable_broadcast_joins(spark: SparkSession):
    """Temporarily disable automatic broadcast joins to simulate cluster-scale tables."""
    return configured(spark, "spark.sql.autoBroadcastJoinThreshold", "-1")


@contextmanager
def eight_partitions(spark: SparkSession) -> Iterator[None]:
    """Use eight shuffle partitions without AQE coalescing, so that skew is visible even on small datasets."""
    with configured(spark, "spark.sql.shuffle.partitions", "8"):
        with configured(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ):
            yield


def largest_partition(rows: DataFrame) -> int:
    return rows.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def explain_plan(rows: DataFrame, mode: str = "simple") -> str:
    return rows.sparkSession._jvm.PythonSQLUtils.explainString(
        rows._jdf.queryExecution(), mode
    )


def assert_scalable_plan(rows: DataFrame) -> None:
    """Assert the plan has no Cartesian or nested-loop join, Python UDF, or single-partition window except top-k."""
    plan = explain_plan(rows)
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython|InPandas", plan)
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan)


@contextmanager
def on_every_write(inspect: Callable[[DataFrame, str], None]) -> Iterator[None]:
    """Call ``inspect(df, path)`` before every Parquet or CSV write in the block, including intermediate writes."""

    def wrap_write(write_method):
        def inspect_and_write(writer, path, *args, **kwargs):
            inspect(writer._df, path)
            return write_method(writer, path, *args, **kwargs)

        return inspect_and_write

    with pytest.MonkeyPatch.context() as monkeypatch:
        for name in ("parquet", "csv"):
            monkeypatch.setattr(
                DataFrameWriter, name, wrap_write(getattr(DataFrameWriter, name))
            )
        yield


@contextmanager
def stopped_at(
    owner: object, name: str, call: int, when=lambda *args: True
) -> Iterator[None]:
    """Inject a failure at the given call (1-based) to a function or method, and assert that the block raises it."""
    original, calls = getattr(owner, name), []

    def fail_on_nth_call(*args, **kwargs):
        if when(*args):
            calls.append(args)
            if len(calls) >= call:
                raise RuntimeError(INJECTED_FAILURE_MESSAGE)
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        monkeypatch.setattr(owner, name, fail_on_nth_call)
        yield
