from meterflow.operators import grouping
from meterflow.operators.series_repair import repair_series
from tests.comparison import assert_same_rows
from tests.execution import largest_partition


def test_repair_series_bounds_partition_size_without_changing_results(
    spark, monkeypatch
):
    readings_df = spark.range(60_000).selectExpr(
        "least(id div 100, 500) AS building_id",
        "int(id < 30000) AS meter",
        "timestampadd(HOUR, id % 100, timestamp_ntz '2016-06-01') AS ts",
        "CASE id % 10 WHEN 3 THEN null WHEN 7 THEN 50D ELSE 1D + id % 2 END AS meter_reading",
    )
    expected = repair_series(readings_df).toArrow()
    monkeypatch.setattr(grouping, "TASK_ROWS", 4_000)
    repaired_df = repair_series(readings_df)
    assert largest_partition(repaired_df) < 8_000
    assert_same_rows(repaired_df.toArrow(), expected)
