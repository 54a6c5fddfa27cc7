"""Tests for resampling, consecutive hour spans and forward fill."""

from itertools import accumulate, groupby

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from meterflow.functions.clock import EPOCH
from meterflow.operators.fill import forward_fill, fill_nulls_from_lookup
from meterflow.operators.resample import DAY, resample_hourly_and_daily, resample
from meterflow.operators.spans import find_hour_spans, merge_spans
from tests.made_up import HOUR, at, make_df, collect_sorted

SERIES_SCHEMA = "series int, ts timestamp_ntz, value double"

few_examples = settings(max_examples=10, deadline=None, derandomize=True, database=None)


def test_resample_includes_empty_days_and_nulls_only_extend_range(spark):
    days = [at(f"2016-01-0{day}") for day in (1, 2, 3, 4)]
    df = make_df(
        spark,
        SERIES_SCHEMA,
        [
            (0, days[0], 2.0),
            (0, days[0] + HOUR, 4.0),
            (0, days[2], 9.0),
            (0, days[3], None),
        ],
    )
    assert collect_sorted(
        resample(df, "value", ["series"], DAY, "mean"), "bucket_start", "n", "mean"
    ) == [
        (days[0], 2, 3.0),
        (days[1], 0, None),
        (days[2], 1, 9.0),
        (days[3], 0, None),
    ]


def test_daily_means_use_raw_rows_not_hourly_means(spark):
    noon = at("2016-01-01 12:00")
    df = make_df(
        spark,
        SERIES_SCHEMA,
        [(0, noon, 0.0), (0, noon + HOUR / 2, 0.0), (0, noon + HOUR, 9.0)],
    )
    means = collect_sorted(
        resample_hourly_and_daily(df, "value", [], "mean"), "grain", "mean"
    )
    assert means == [("day", 3.0), ("hour", 0.0), ("hour", 9.0)]


def find_consecutive_runs(hours):
    runs = (
        list(run)
        for _, run in groupby(enumerate(sorted(hours)), lambda pair: pair[1] - pair[0])
    )
    return [(run[0][1], run[-1][1]) for run in runs]


@few_examples
@given(
    stretches=st.lists(
        st.tuples(st.integers(-100, 100), st.integers(1, 80)), min_size=1, max_size=4
    ),
    spoiled=st.sets(st.integers(-100, 100), max_size=4),
)
def test_merged_spans_match_consecutive_runs_of_valid_hours(spark, stretches, spoiled):
    hours = [
        hour for start, length in stretches for hour in range(start, start + length)
    ]
    rows = [(0, EPOCH + hour * HOUR, 0.0) for hour in hours] + [
        (0, EPOCH + hour * HOUR, 1.0) for hour in spoiled
    ]
    spans_df = find_hour_spans(
        make_df(spark, SERIES_SCHEMA, rows), ["series"], unless=col("value") > 0
    )
    assert collect_sorted(
        merge_spans(spans_df, ["series"]), "first", "last"
    ) == find_consecutive_runs(set(hours) - spoiled)


@few_examples
@given(
    positions=st.sets(st.integers(0, 399), min_size=20, max_size=60),
    observed=st.sets(st.integers(0, 19), min_size=1, max_size=5),
)
def test_hierarchical_forward_fill_matches_single_pass_fill(spark, positions, observed):
    values = [index if index in observed else None for index in range(len(positions))]
    rows = [
        (0, position // 100, position // 10, position, value)
        for position, value in zip(sorted(positions), values)
    ]
    other_series_row = (1, 9, 90, 900, None)
    input_df = make_df(
        spark,
        "series int, hundreds int, tens int, place int, value int",
        [*rows, other_series_row],
    )
    filled_df = forward_fill(
        input_df, ["value"], groups=["series"], order=["hundreds", "tens", "place"]
    )

    expected = accumulate(values, lambda last, value: last if value is None else value)
    assert [value for _, value in collect_sorted(filled_df, "place", "value")] == [
        *expected,
        None,
    ]


def test_lookup_fill_replaces_only_nulls_and_preserves_all_rows(spark):
    df = make_df(
        spark, "key int, value double", [(1, None), (1, None), (1, 5.0), (2, None)]
    )
    lookup_df = make_df(spark, "key int, value double", [(1, 7.0), (3, 9.0)])
    assert collect_sorted(
        fill_nulls_from_lookup(df, lookup_df, ["key"], ["value"])
    ) == [(1, 5.0), (1, 7.0), (1, 7.0), (2, None)]
