import re
from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.ml.functions import vector_to_array

from meterflow.ml import boosting
from meterflow.ml.boosting import Booster, Examples
from meterflow.operators import lots
from meterflow.operators.lots import COPIES, Lots
from meterflow.sources.folders import materialize
from tests.comparison import assert_same_rows
from tests.execution import (
    largest_partition,
    disable_broadcast_joins,
    on_every_write,
    explain_plan,
)
from tests.made_up import collect_sorted
from tests.test_boosting import HOURLY_TS_EXPR, NOISE_EXPR, STUMPS, make_training_df


@pytest.fixture(scope="module")
def rows(spark):
    """Return skewed training data (half the rows in one building) with some null site IDs and duplicate rows."""
    building_expr = "if(id % 2 = 0, 0, id % 97)"
    columns = {
        "building_id": building_expr,
        "site_id": f"nullif({building_expr} % 5, 4)",
        "meter": "int(id % 3)",
    }
    unique_df = make_training_df(
        spark,
        3000,
        **columns,
        ts=HOURLY_TS_EXPR,
        hour="id % 24",
        label=NOISE_EXPR,
        fold="int(id div 1500)",
    )
    return materialize(unique_df.union(unique_df.filter("id % 10 = 1")))


@pytest.fixture
def nothing_is_cached(monkeypatch):
    monkeypatch.setattr(boosting, "MAX_CACHED_ROWS", 0)
    monkeypatch.setattr(lots, "LOT_ROWS", 50)


def sum_weights_by_group(examples):
    grouped = examples.of(0).groupBy(
        vector_to_array("features").alias("slots"), "label", "held_out"
    )
    return collect_sorted(grouped.sum("weight"))


def test_materialized_examples_match_cached_examples(spark, rows, request):
    with Examples(rows, 2) as cached:
        expected = sum_weights_by_group(cached)
    request.getfixturevalue("nothing_is_cached")
    with disable_broadcast_joins(spark), Examples(rows, 2) as materialized:
        assert (
            sum_weights_by_group(materialized) == expected
            and materialized.fold_sizes == cached.fold_sizes
        )
        assert not re.search(
            "Exchange|InMemoryTableScan", explain_plan(materialized.of(0))
        )
        files = [Path(urlparse(file).path) for file in materialized.of(0).inputFiles()]
    assert files and not any(file.exists() for file in files)


def test_large_dataset_has_one_partition_per_core_and_deterministic_order(
    spark, rows, nothing_is_cached
):
    with Examples(rows, 2) as examples, Examples(
        rows.repartition(7), 2
    ) as repartitioned:
        assert (
            examples.of(0).rdd.getNumPartitions()
            == spark.sparkContext.defaultParallelism
        )
        assert examples.of(0).collect() == repartitioned.of(0).collect()


def test_bucketed_join_splits_hot_key_without_extra_shuffle(
    spark, no_broadcasts, nothing_is_cached
):
    skewed_df = spark.range(8000).selectExpr("nullif(least(id, 4000), 7) AS key", "id")
    lookup_df = spark.range(3000, 5000).selectExpr("id AS key", "-id AS value")
    partitioner = Lots(["key"], 8, Lots.of(skewed_df, ["key"]).split_keys)
    joined_df = partitioner.join(partitioner.deal(skewed_df), lookup_df)
    assert largest_partition(joined_df) < 2000
    assert (
        len(re.findall(r"Exchange hashpartitioning\(key", explain_plan(joined_df))) == 2
    )
    assert_same_rows(
        joined_df.drop("_lot", COPIES).toArrow(),
        skewed_df.join(lookup_df, "key", "left").toArrow(),
    )


def test_large_dataset_computes_train_and_validation_errors_in_one_pass(
    spark, rows, monkeypatch
):
    calls = []
    original_error_curves = boosting._error_curves
    monkeypatch.setattr(
        boosting,
        "_error_curves",
        lambda *args: calls.append(args) or original_error_curves(*args),
    )

    def compute_learning_curves(examples):
        booster = Booster(examples, 1, STUMPS)
        for num_trees in (3, 2):
            booster.grow(num_trees)
        return booster.train_curve + booster.validation_curve

    with Examples(rows, 2) as examples:
        expected = compute_learning_curves(examples)
        monkeypatch.setattr(boosting, "MAX_CACHED_ROWS", 0)
        assert (
            compute_learning_curves(examples) == pytest.approx(expected, rel=1e-12)
            and len(calls) == 2
        )


def test_bucketed_join_avoids_sort(spark, no_broadcasts):
    df = spark.range(400).selectExpr("id % 50 AS key", "id")
    lookup_df = spark.range(50).selectExpr("id AS key", "-id")
    partitioner = Lots.of(df, ["key"])
    assert "Sort" not in explain_plan(partitioner.join(partitioner.deal(df), lookup_df))


def test_most_shuffle_data_is_released_before_final_write(
    rows, nothing_is_cached, monkeypatch
):
    events = []
    monkeypatch.setattr(
        boosting, "release_shuffles", lambda spark: events.append("release")
    )
    with on_every_write(
        lambda df, _: "weight" in df.columns and events.append(df.count())
    ):
        with Examples(rows, 2) as examples:
            assert sum(examples.fold_sizes.values()) == 3300
    first_count, first_release, last_count, last_release = events[-4:]
    assert (
        first_release == last_release == "release"
        and first_count == 3000 - last_count
        and 0 < last_count < first_count
    )


def test_fold_training_partitions_are_balanced(spark, nothing_is_cached):
    columns = {"building_id": "if(id % 4 = 0, 0, id % 20011)", "fold": "int(id % 3)"}
    training_df = materialize(
        make_training_df(
            spark,
            60_000,
            **columns,
            ts=HOURLY_TS_EXPR,
            hour="id % 24",
            label=NOISE_EXPR,
        )
    )
    with Examples(training_df, 3) as examples:
        assert sum(examples.fold_sizes.values()) == 60_000
        assert (
            largest_partition(examples.of(0))
            < 1.25 * 60_000 / spark.sparkContext.defaultParallelism
        )


@pytest.mark.parametrize(
    "bagging, scored_rows", [(1.0, 1650), (0.8, 3300)], ids=["all rows", "bagged"]
)
def test_training_rows_are_scored_only_when_bagging(
    rows, monkeypatch, bagging, scored_rows
):
    scored_counts = []
    original_error_curves = boosting._error_curves

    def spy_error_curves(trees, df):
        scored_counts.append(df.groupBy().sum("weight").first()[0])
        return original_error_curves(trees, df)

    def compute_learning_curves(examples):
        booster = Booster(
            examples,
            1,
            replace(
                STUMPS, num_leaves=16, feature_fraction=0.85, bagging_fraction=bagging
            ),
        )
        for num_trees in (1, 3, 1):
            booster.grow(num_trees)
        return booster.train_curve + booster.validation_curve

    monkeypatch.setattr(boosting, "_error_curves", spy_error_curves)
    with Examples(rows, 2) as examples:
        expected = compute_learning_curves(examples)
        monkeypatch.setattr(boosting, "MAX_CACHED_ROWS", 0)
        assert (
            compute_learning_curves(examples) == pytest.approx(expected, rel=1e-12)
            and scored_counts == [scored_rows] * 3
        )


def test_large_dataset_is_written_without_dictionary_encoding(rows, nothing_is_cached):
    with Examples(rows.drop("fold")) as examples:
        row_groups = [
            pq.read_metadata(urlparse(file).path).row_group(0)
            for file in examples.of(0).inputFiles()
        ]
    columns = [
        group.column(index)
        for group in row_groups
        for index in range(group.num_columns)
    ]
    assert sum(group.num_rows for group in row_groups) == 3000
    assert not any(column.has_dictionary_page for column in columns)
