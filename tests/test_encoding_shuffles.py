import re

from meterflow.ml.encoding import fit_encoding
from meterflow.operators import grouping
from meterflow.sources.tables import estimate_size_bytes
from tests.comparison import assert_same_rows
from tests.execution import configured, on_every_write, explain_plan
from tests.test_boosting import HOURLY_TS_EXPR, NOISE_EXPR, make_training_df


def make_categorical_df(spark):
    categories = {
        "building_id": "id % 20",
        "site_id": "id % 5",
        "primary_use": "id % 4",
        "meter": "int(id % 3)",
    }
    return make_training_df(
        spark, 400, **categories, ts=HOURLY_TS_EXPR, hour="id % 24", label=NOISE_EXPR
    )


def shuffled_columns(plan: str) -> list[str]:
    return re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)


def test_rows_are_shuffled_once_before_exploding_by_trend(spark, monkeypatch):
    monkeypatch.setattr(grouping, "TASK_ROWS", 100)
    plans = []
    with on_every_write(lambda df, _: plans.append(explain_plan(df, "formatted"))):
        fit_encoding(make_categorical_df(spark))
    (columns,) = shuffled_columns(plans[0])
    assert "label" in columns and "term" not in columns


def test_large_profile_joins_do_not_shuffle_trend_columns(spark, no_broadcasts):
    df = make_categorical_df(spark)
    shuffles = shuffled_columns(
        explain_plan(fit_encoding(df).describe(df), "formatted")
    )
    assert shuffles and not any("_cos24" in columns for columns in shuffles)


def test_uses_shuffled_hash_join_when_profile_partitions_fit_in_memory(spark):
    df = make_categorical_df(spark)
    encoding = fit_encoding(df)
    expected = encoding.describe(df).toArrow()
    size = estimate_size_bytes(encoding.profiles["building_id"])
    with configured(spark, "spark.sql.autoBroadcastJoinThreshold", str(size // 2)):
        encoded_df = encoding.describe(df)
        assert "ShuffledHashJoin" in explain_plan(
            encoded_df
        ) and "Sort" not in explain_plan(encoded_df)
        assert_same_rows(encoded_df.toArrow(), expected)
