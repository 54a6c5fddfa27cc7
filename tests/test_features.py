"""Tests for vocabularies, row numbering, fold assignment and the training matrix."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, count_if, expr, least, lit

from meterflow.operators import folds
from meterflow.operators.matrix import assemble_feature_vectors
from meterflow.operators.ordering import number_rows
from meterflow.operators.vocabulary import (
    SHORT_VALUE_BYTES,
    SMALL_VOCABULARY_SIZE,
    Vocabulary,
)
from meterflow.plans.features import shuffled_folds, training_matrix
from meterflow.plans.shared_sql import CLEANED_READINGS
from meterflow.schemas import READING_COLUMNS
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.execution import eight_partitions, largest_partition
from tests.made_up import HOUR, at, make_df, collect_sorted


def test_saved_vocabulary_maps_unseen_values_to_one_extra_code(spark, tmp_path):
    seen = [("Office",), ("Education",), ("Lodging",), ("Office",), (None,)]
    Vocabulary.fit(make_df(spark, "use string", seen), "use").save(
        str(tmp_path / "uses")
    )
    vocabulary = Vocabulary.load(spark, str(tmp_path / "uses"))
    encoded_df = vocabulary.encode(
        make_df(spark, "use string", [*seen[1:], ("Retail",), ("office",)]),
        "use",
        "code",
    )
    assert dict(collect_sorted(encoded_df)) == {
        None: None,
        "Education": 0,
        "Lodging": 1,
        "Office": 2,
        "Retail": 3,
        "office": 3,
    }


def test_vocabulary_too_large_to_collect_uses_distributed_ranking(spark, no_broadcasts):
    size = SMALL_VOCABULARY_SIZE + 5
    df = spark.range(size).withColumn("value", col("id") * 7 - 100)
    vocabulary = Vocabulary.fit(df, "value")
    assert vocabulary.size == size
    assert vocabulary.encode(df, "value", "code").filter("code = id").count() == size


def test_long_values_are_not_collected_to_driver(spark):
    df = make_df(
        spark, "use string", [("b" * (SHORT_VALUE_BYTES + 1),), ("c",), ("a",)]
    )
    vocabulary = Vocabulary.fit(df, "use")
    assert vocabulary.codes.inputFiles()
    assert [
        code for _, code in collect_sorted(vocabulary.encode(df, "use", "code"))
    ] == [0, 1, 2]


def test_row_numbering_spreads_skewed_key_across_tasks(spark):
    df = spark.range(8000, numPartitions=1).select(least("id", lit(100)).alias("value"))
    with eight_partitions(spark):
        numbered_df, count = number_rows(df, ["value"], "position")
    assert count == 8000
    assert collect_sorted(numbered_df) == [
        (position, min(position, 100)) for position in range(8000)
    ]
    assert len(numbered_df.inputFiles()) > 4


@pytest.mark.parametrize(
    "count, sizes", [(11, [4, 4, 3]), (9, [3, 3, 3]), (2, [1, 1, 0])]
)
def test_contiguous_folds_assign_remainder_to_first_folds(spark, count, sizes):
    folds_df, actual_sizes = folds.assign_contiguous_folds(spark.range(count), ["id"])
    assert actual_sizes == sizes
    expected_folds = [fold for fold, size in enumerate(sizes) for _ in range(size)]
    assert collect_sorted(folds_df, "id", "fold") == list(enumerate(expected_folds))


@pytest.mark.parametrize(
    "day_sizes", [[11], [3, 3, 3], [1, 9, 1], [2, 3, 1, 1, 4, 2], [1, 1, 1]], ids=str
)
def test_sorting_only_boundary_days_gives_same_folds_as_global_sort(spark, day_sizes):
    times = [
        at("2016-01-01") + (48 * day + hour) * HOUR
        for day, size in enumerate(day_sizes)
        for hour in range(size)
    ]
    folds_df, _ = folds.assign_time_folds(
        make_df(spark, "ts timestamp_ntz", [(ts,) for ts in reversed(times)]), ["ts"]
    )
    assert collect_sorted(folds_df) == [
        (ts, fold)
        for fold, block in enumerate(np.array_split(times, 3))
        for ts in block
    ]


def test_shuffled_folds_preserve_rows_and_are_independent_of_partitioning(
    spark, awkward_tables
):
    folds_df = shuffled_folds(spark, awkward_tables)
    assert_matches_sql(
        folds_df.drop("fold"), f"FROM {CLEANED_READINGS}", awkward_tables
    )
    repartitioned_df = (
        folds_df.drop("fold").repartition(5).sortWithinPartitions("meter_reading")
    )
    assert_same_rows(
        folds.assign_shuffled_folds(repartitioned_df, READING_COLUMNS).toArrow(),
        folds_df.toArrow(),
    )


@pytest.mark.parametrize("group", ["true", "meter", "month(ts)", "building_id"])
@pytest.mark.parametrize("tables", ["realistic_tables", "awkward_tables"])
def test_shuffled_folds_are_balanced_within_any_group(spark, request, tables, group):
    groups = shuffled_folds(spark, request.getfixturevalue(tables)).groupBy(expr(group))
    for _, *sizes in groups.agg(
        *[count_if(col("fold") == fold) for fold in range(3)]
    ).collect():
        n = sum(sizes)
        assert all(abs(size - n / 3) <= 0.02 * n + 4 * math.sqrt(n) for size in sizes)


def test_duplicate_rows_are_balanced_across_folds_and_spread_across_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr(folds, "COPIES_PER_TASK", 100)
    with eight_partitions(spark):
        folds_df = folds.assign_shuffled_folds(
            spark.range(6000).select(lit(1).alias("value")), ["value"], folds=4
        )
        assert largest_partition(folds_df) < 2000
    assert collect_sorted(folds_df.groupBy("fold").count()) == [
        (fold, 1500) for fold in range(4)
    ]


def test_spark_ml_treats_matrix_codes_as_categorical(spark, learnable_tables):
    assembled_df = assemble_feature_vectors(training_matrix(spark, learnable_tables))
    nominal_attrs = assembled_df.schema["features"].metadata["ml_attr"]["attrs"][
        "nominal"
    ]
    assert {attr["name"]: attr["num_vals"] for attr in nominal_attrs} == {
        "building_code": 6,
        "site_code": 3,
        "meter_code": 3,
        "use_code": 2,
        "weekday": 7,
    }
