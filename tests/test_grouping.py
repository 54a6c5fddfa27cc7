import re

import pytest

from meterflow.operators import grouping
from meterflow.operators.grouping import aggregate_by_key
from meterflow.plans.quality import repeated_keys_report
from meterflow.plans.quality_sql import REPEATED_KEYS_REPORT
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.execution import largest_partition, explain_plan


@pytest.mark.parametrize("count", [60_000, 240_000])
def test_partition_size_stays_bounded_as_skewed_input_grows(spark, monkeypatch, count):
    monkeypatch.setattr(grouping, "TASK_ROWS", 5_000)
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 101 > 0 THEN id END AS key"
    df = spark.range(count, numPartitions=count // 5_000).selectExpr(key_expr)
    agg_inputs = []
    counts_df = aggregate_by_key(
        df,
        ["key"],
        lambda subset_df: agg_inputs.append(subset_df)
        or subset_df.groupBy("key").count(),
    )
    assert max(map(largest_partition, agg_inputs)) < 7_500
    assert_same_rows(counts_df.toArrow(), df.groupBy("key").count().toArrow())


def test_repeated_keys_report_repartitions_large_tables_by_size(
    spark, realistic_tables, monkeypatch
):
    monkeypatch.setattr(grouping, "TASK_ROWS", 5_000)
    report_df = repeated_keys_report(spark, realistic_tables)
    assert len(re.findall("REPARTITION_BY_NUM", explain_plan(report_df))) == 4
    assert_matches_sql(report_df, REPEATED_KEYS_REPORT, realistic_tables)
