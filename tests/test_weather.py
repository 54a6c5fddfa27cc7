import pytest

from meterflow.operators.weather import WeatherDays, repair, repair_by_date
from meterflow.schemas import WEATHER_MEASURES
from meterflow.sources.tables import read_table
from tests.made_up import HOUR, at, make_df, collect_sorted


def get_repaired_values(spark, measure, rows, repair_fn=repair):
    """Return the repaired values of the input rows, ordered by site and timestamp."""
    weather_df = make_df(
        spark,
        f"site_id bigint, ts timestamp_ntz, {measure} double",
        [(s, at(t), v) for s, t, v in rows],
    )
    repaired_df = repair_fn(weather_df, [measure], expected_sites=[]).filter(
        "NOT is_added"
    )
    return [
        value for _, _, value in collect_sorted(repaired_df, "site_id", "ts", measure)
    ]


def test_hourly_grid_aligns_to_latest_timestamp_and_includes_missing_sites(spark):
    weather_df = make_df(
        spark,
        "weather_train",
        [(0, at("2016-01-01 00:30")), (0, at("2016-01-01 02:15"))],
    )
    assert collect_sorted(
        repair(weather_df, expected_sites=[0, 1]), "site_id", "ts", "is_added"
    ) == [
        (0, at("2016-01-01 00:30"), False),
        (0, at("2016-01-01 01:15"), True),
        (0, at("2016-01-01 02:15"), False),
        (1, at("2016-01-01 01:15"), True),
        (1, at("2016-01-01 02:15"), True),
    ]


def test_unaligned_row_on_day_before_grid_start_adds_no_hours(spark):
    weather_df = make_df(
        spark,
        "weather_train",
        [(0, at("1969-12-30 23:30")), (1, at("1969-12-31 00:00"))],
    )
    assert collect_sorted(
        WeatherDays.of(weather_df, expected_sites=[]).missing_hours()
    ) == [(0, at("1969-12-31 00:00"))]


def test_outages_include_leading_and_trailing_gaps(spark):
    hours = [at("2016-03-13") + offset * HOUR for offset in range(70)]
    weather_df = make_df(
        spark,
        "weather_train",
        [(0, hours[0]), (0, hours[69]), (1, hours[1]), (1, hours[2])],
    )
    assert collect_sorted(WeatherDays.of(weather_df, expected_sites=[]).outages()) == [
        (0, hours[1], hours[68], 68),
        (1, hours[0], hours[0], 1),
        (1, hours[3], hours[69], 67),
    ]


def test_repair_leaves_no_missing_hours(spark, awkward_tables):
    repaired_df = repair(read_table(spark, awkward_tables, "weather_train"))
    assert WeatherDays.of(repaired_df).missing_hours().isEmpty()


def test_repair_preserves_observed_values(spark, awkward_tables):
    def unpivot_measures(df):
        return df.unpivot(
            ["site_id", "ts"], list(WEATHER_MEASURES), "measure", "value"
        ).dropna()

    weather_df = read_table(spark, awkward_tables, "weather_train")
    assert (
        unpivot_measures(weather_df)
        .exceptAll(unpivot_measures(repair(weather_df).filter("NOT is_added")))
        .isEmpty()
    )


def test_temperature_is_imputed_with_daily_mean_and_not_forward_filled(spark):
    rows = [
        (0, "2016-01-01 00:00", 10.0),
        (0, "2016-01-01 01:00", None),
        (0, "2016-01-01 02:00", 20.0),
    ]
    assert get_repaired_values(
        spark, "air_temperature", [*rows, (0, "2016-01-02", None)]
    ) == [10.0, 15.0, 20.0, None]


def test_wind_direction_is_imputed_with_arithmetic_mean(spark):
    rows = [
        (0, "2016-01-01 00:00", 350.0),
        (0, "2016-01-01 01:00", 10.0),
        (0, "2016-01-01 02:00", None),
    ]
    assert get_repaired_values(spark, "wind_direction", rows)[-1] == 180.0


@pytest.mark.parametrize("method, fill", [(repair, 20.0), (repair_by_date, 30.0)])
def test_only_default_repair_averages_across_years(spark, method, fill):
    rows = [
        (0, "2017-03-01", 10.0),
        (0, "2018-03-01", 30.0),
        (0, "2018-03-01 01:00", None),
    ]
    assert get_repaired_values(spark, "air_temperature", rows, method)[-1] == fill


@pytest.mark.parametrize(
    "method, expected",
    [
        (repair, [None, 2.0, 8.0, 8.0, 8.0]),
        (repair_by_date, [None, 2.0, 2.0, 8.0, None]),
    ],
)
def test_default_repair_forward_fills_by_day_then_month_and_across_sites(
    spark, method, expected
):
    rows = [
        (0, "2016-01-01", None),
        (0, "2016-01-02", 2.0),
        (0, "2016-01-03", None),
        (0, "2016-02-02", 8.0),
    ]
    assert (
        get_repaired_values(
            spark, "cloud_coverage", [*rows, (1, "2016-01-01", None)], method
        )
        == expected
    )


def test_repair_forward_fills_across_sparse_site_ids(spark):
    pressure_by_site = {
        -(2**62): None,
        -5: 1.0,
        3: None,
        2**20: None,
        2**40: 4.0,
        2**40 + 1: None,
        2**62: None,
    }
    rows = [
        (site_id, "2016-01-01", value) for site_id, value in pressure_by_site.items()
    ]
    assert get_repaired_values(spark, "sea_level_pressure", rows) == [
        None,
        1.0,
        1.0,
        1.0,
        4.0,
        4.0,
        4.0,
    ]
