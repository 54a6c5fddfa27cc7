import time
from threading import Barrier

import pytest
from pyspark.ml.regression import GBTRegressor

from meterflow import session
from meterflow.ml import capacity
from meterflow.ml.boosting import BoostedTrees, Examples
from meterflow.ml.capacity import room_for, row_limit
from meterflow.session import run_concurrently
from meterflow.sources.folders import materialize
from tests.test_boosting import NOISE_EXPR, STUMPS, make_training_df


def test_fits_run_serially_when_combined_size_exceeds_memory(spark, monkeypatch):
    events = []

    def fake_fit(regressor, df):
        events.append("start")
        time.sleep(1)
        events.append("end")

    monkeypatch.setattr(GBTRegressor, "_fit", fake_fit)
    monkeypatch.setattr(capacity, "row_limit", lambda spark: 150)
    run_concurrently(
        spark,
        [
            lambda: BoostedTrees(STUMPS).fit(
                make_training_df(spark, 100, label=NOISE_EXPR)
            )
        ]
        * 2,
    )
    assert events == ["start", "end"] * 2


def test_small_fits_run_concurrently_after_oversized_fit_fails(spark):
    with pytest.raises(ZeroDivisionError), room_for(spark, 2 * row_limit(spark)):
        raise ZeroDivisionError
    barrier = Barrier(3, timeout=30)

    def fit():
        with room_for(spark, 100):
            return barrier.wait()

    assert sorted(run_concurrently(spark, [fit] * 3)) == [0, 1, 2]


def test_queued_fit_does_not_materialize_examples(spark, monkeypatch):
    events = []
    original_init = Examples.__init__
    original_exit = Examples.__exit__
    monkeypatch.setattr(
        Examples,
        "__init__",
        lambda *args: events.append("store") or original_init(*args),
    )
    monkeypatch.setattr(
        Examples,
        "__exit__",
        lambda *args: original_exit(*args) or events.append("remove"),
    )
    monkeypatch.setattr(capacity, "row_limit", lambda spark: 150)
    run_concurrently(
        spark,
        [
            lambda: BoostedTrees(STUMPS).fit(
                make_training_df(spark, 100, label=NOISE_EXPR)
            )
        ]
        * 2,
    )
    assert events == ["store", "remove"] * 2


def test_completed_shuffles_are_cleaned_up_during_large_fit(spark, monkeypatch):
    def get_shuffle_ids():
        return set(
            spark._jsc.sc()
            .env()
            .mapOutputTracker()
            .shuffleStatuses()
            .keySet()
            .mkString(" ")
            .split()
        )

    monkeypatch.setattr(session, "SWEEP_SECONDS", 0.5)
    monkeypatch.setattr(session, "SWEEP_SHARE", 1)
    existing_ids = get_shuffle_ids()
    shuffled_df = spark.range(100).repartition(2)
    shuffled_df.collect()
    new_ids = get_shuffle_ids() - existing_ids
    # A plan that has survived a full GC can only be freed by another full GC.
    spark._jvm.System.gc()
    with room_for(spark, row_limit(spark)):
        del shuffled_df
        deadline = time.monotonic() + 60
        while new_ids & get_shuffle_ids() and time.monotonic() < deadline:
            time.sleep(0.5)
        assert new_ids and not new_ids & get_shuffle_ids()
