import logging
import math
from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from meterflow.functions.numeric import root_mean_square
from meterflow.ml.boosting import BoostedTrees, Examples, Stop
from meterflow.ml.encoding import SLOT_PREDICTORS, fit_encoding
from meterflow.ml.settings import FULL, MAX_BINS, QUICK, TreeSettings
from meterflow.operators.features import (
    CATEGORICAL_PREDICTORS,
    NULLABLE_NUMERIC_PREDICTORS,
)
from tests.made_up import collect_sorted

STUMPS = TreeSettings(num_leaves=2, max_rounds=3)
NOISE_EXPR = "pmod(xxhash64(id, 1), 1000) / 100D"
HOURLY_TS_EXPR = "timestamp_seconds(3600 * id)"


def make_training_df(spark, count, **columns):
    """Build training rows whose predictors are constant or null unless overridden by SQL expressions over ``id``."""
    defaults = dict.fromkeys((*CATEGORICAL_PREDICTORS, "hour"), "0") | dict.fromkeys(
        NULLABLE_NUMERIC_PREDICTORS, "double(null)"
    )
    return spark.range(count).selectExpr(
        "id", *[f"{sql} AS {name}" for name, sql in (defaults | columns).items()]
    )


@pytest.mark.parametrize(
    "errors, patience, stop",
    [
        ([5, 4, 4.5, 4.2, 3], 2, Stop(last=4, best=2, is_early=True)),
        ([5, 4, 4.5, 4.2, 3], 3, Stop(last=5, best=5, is_early=False)),
        ([5, 4, 4, 4, 3], 2, Stop(last=4, best=2, is_early=True)),
        ([1, 2, 3], 0, Stop(last=3, best=1, is_early=False)),
    ],
)
def test_early_stopping_patience_counts_from_first_best_round(errors, patience, stop):
    assert Stop.of(errors, patience) == stop


def test_proposed_hyperparameters_are_rounded_half_to_even_and_clamped():
    proposal = {
        "max_depth": 10.5,
        "num_leaves": 11.5,
        "feature_fraction": 1.2,
        "bagging_fraction": -1,
        "lambda_l1": -3,
    }
    settings = TreeSettings().with_proposal(proposal)
    assert [getattr(settings, name) for name in proposal] == [10, 12, 1.0, 0.0, 0.0]


@pytest.mark.parametrize(
    "leaves, limit, depth",
    [(31, 30, 5), (1024, 11, 10), (1280, 11, 11), (1280, 10, 10)],
)
def test_depth_is_derived_from_num_leaves(leaves, limit, depth):
    assert TreeSettings(num_leaves=leaves, max_depth=limit).depth == depth


def test_first_tree_depth_is_reduced_only_for_long_runs():
    assert (
        FULL.ensemble.first_depth,
        QUICK.ensemble.first_depth,
        STUMPS.first_depth,
    ) == (5, 8, 1)


def test_later_trees_are_scaled_by_learning_rate(spark):
    label = "double(10 * (id % 2) + 2 * (id div 2 % 2))"
    df = make_training_df(
        spark, 400, hour="id % 2", weekday="id div 2 % 2", label=label
    )
    model = BoostedTrees(replace(STUMPS, max_rounds=2, learning_rate=0.25)).fit(df)
    predictions = [
        prediction
        for prediction, in collect_sorted(
            model.transform(df).select("prediction").distinct()
        )
    ]
    assert predictions == pytest.approx([0.75, 1.25, 10.75, 11.25])


def test_single_split_separates_non_contiguous_categories(spark):
    df = make_training_df(
        spark, 700, weekday="id % 7", label="double(id % 7 IN (1, 4))"
    )
    scored_df = BoostedTrees(replace(STUMPS, max_rounds=1)).fit(df).transform(df)
    assert scored_df.filter("abs(prediction - label) > 1e-9").isEmpty()


def compute_rmse(model, df):
    return (
        model.transform(df)
        .agg(root_mean_square(col("prediction") - col("label")))
        .first()[0]
    )


def test_encoding_preserves_building_levels_with_fixed_feature_count(spark):
    df = make_training_df(
        spark, 100_000, building_id="id % 5000", label="double(id % 2 * 6)"
    )
    model = BoostedTrees(TreeSettings(max_rounds=1)).fit(df)
    assert model.trees.numFeatures == len(SLOT_PREDICTORS)
    max_error_df = model.encoding.describe(df).selectExpr(
        "max(abs(_building_id_level_0 + 3 - label))"
    )
    assert max_error_df.first()[0] == pytest.approx(3 / 21, abs=1e-5)
    assert compute_rmse(model, df) < 0.01


@pytest.mark.parametrize(
    "category, count", [("building_id", 60), ("building_id", 600), ("site_id", 600)]
)
def test_learns_opposite_daily_profiles_with_equal_means_at_any_cardinality(
    spark, category, count
):
    columns = {
        category: "id div 96",
        "hour": "id % 24",
        "label": "if((id % 24 < 12) = (id div 96 % 2 = 0), 6D, 2D)",
    }
    df = make_training_df(spark, 96 * count, **columns)
    # A constant prediction is off by 2 on every row. Errors are only allowed in the one bin that mixes both profiles.
    assert compute_rmse(
        BoostedTrees(TreeSettings(max_rounds=1)).fit(df), df
    ) < 2 / math.sqrt(MAX_BINS)


def test_held_out_encoding_has_no_target_leakage(spark):
    def compute_features(label):
        columns = {
            "building_id": "id % 4",
            "ts": HOURLY_TS_EXPR,
            "hour": "id % 24",
            "air_temperature": NOISE_EXPR,
        }
        df = make_training_df(spark, 400, label=label, **columns)
        encoding = fit_encoding(df)
        return (
            encoding.describe(df, held_out=True)
            .orderBy("id")
            .select(encoding.features(0))
            .take(5)
        )

    baseline = compute_features(NOISE_EXPR)
    perturbed = compute_features(f"if(id = 0, 1000, {NOISE_EXPR})")
    assert baseline[0] == perturbed[0] and baseline != perturbed


@pytest.mark.parametrize(
    "area", ["double({})", "bigint(expm1({}))"], ids=["log area", "raw area"]
)
def test_unseen_building_falls_back_to_meter_type_and_area_prior(spark, area):
    columns = {"meter": "id % 2", "square_feet": area.format("10 + 2 * (id div 2 % 2)")}
    df = make_training_df(
        spark,
        400,
        building_id="id % 8",
        label="double(1 + id % 2 * 6 + id div 2 % 2)",
        **columns,
    )
    model = BoostedTrees(TreeSettings(max_rounds=1)).fit(df)

    unseen_df = make_training_df(
        spark, 4, building_id="99", site_id="null", primary_use="null", **columns
    )
    levels_df = (
        model.encoding.describe(unseen_df)
        .orderBy("id")
        .selectExpr("4.5 + _meter_effect_0 + _building_id_level_0")
    )
    assert [level for level, in levels_df.collect()] == pytest.approx(
        [1, 7, 2, 8], abs=1e-5
    )
    assert model.transform(unseen_df).filter("prediction BETWEEN 1 AND 8").count() == 4


def test_training_rows_are_not_deduplicated(spark):
    df = make_training_df(spark, 100, label="if(id = 0, 100D, 0D)")
    assert BoostedTrees(STUMPS).fit(df).transform(
        df
    ).first().prediction == pytest.approx(1.0)


def test_fits_when_all_rows_are_identical(spark):
    df = make_training_df(spark, 100, label="2.5D")
    assert BoostedTrees(STUMPS).fit(df).transform(
        df
    ).first().prediction == pytest.approx(2.5)


def test_encoding_lineage_is_truncated_before_training(spark):
    with Examples(
        make_training_df(spark, 100, building_id="id % 5", label=NOISE_EXPR)
    ) as examples:
        plan = examples.of(0)._jdf.queryExecution().analyzed().toString()
    assert "parquet" in plan and "Join" not in plan
