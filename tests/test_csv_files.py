import pytest

from meterflow.jobs.exploration import exploration_job
from meterflow.jobs.exploration_sql import EXPLORATION_JOB
from meterflow.jobs.ingest import CSV_INPUTS, load_csv_inputs
from meterflow.schemas import SCHEMAS
from meterflow.sources.csv_files import read_csv, write_csv
from meterflow.sources.tables import read_table
from tests.comparison import assert_matches_sql
from tests.made_up import HEADER, at, make_df, collect_sorted, write_tables


@pytest.fixture(scope="module")
def csv_tables(spark, realistic_tables, tmp_path_factory):
    csv_dir = tmp_path_factory.mktemp("csv")
    for name in CSV_INPUTS:
        df = read_table(spark, realistic_tables, name)
        write_csv(df.select(*sorted(df.columns)), str(csv_dir / f"{name}.csv"))
    return str(csv_dir)


def load_csv_readings(spark, data_dir, *file_contents):
    table_dir = data_dir / "meter_readings.csv"
    table_dir.mkdir()
    for index, text in enumerate(file_contents):
        (table_dir / f"{index}.csv").write_text(text, encoding="utf-8", newline="")
    return read_table(spark, str(data_dir), "meter_readings")


VALUES_NEEDING_QUOTES = [
    "a,b",
    'say "hi"',
    '"',
    '""',
    "two\nlines",
    "crlf\r\nline",
    "cr\rline",
]
EDGE_CASE_VALUES = [" padded\t", "back\\slash\\", "#1", "NaN", "資料🏫"]


@pytest.mark.parametrize("text", VALUES_NEEDING_QUOTES + EDGE_CASE_VALUES)
def test_round_trip_preserves_text(spark, tmp_path, text):
    df = make_df(
        spark,
        "first string, id int, last string",
        [(text, 1, text), (None, 2, "plain")],
    ).coalesce(1)
    write_csv(df, str(tmp_path / "texts"))
    assert collect_sorted(
        read_csv(spark, str(tmp_path / "texts"), df.schema)
    ) == collect_sorted(df)


def test_round_trip_preserves_numeric_precision_and_dst_gap_timestamps(spark, tmp_path):
    values = [0.1 + 0.2, 5e-324, 1.7976931348623157e308, -1e21, None]
    df = make_df(
        spark,
        "meter_readings",
        [(2**62, 0, at("2016-03-13 02:30"), value) for value in values],
    )
    write_csv(df, str(tmp_path / "readings"))
    assert collect_sorted(
        read_csv(spark, str(tmp_path / "readings"), SCHEMAS["meter_readings"])
    ) == collect_sorted(df)


def test_columns_are_matched_by_name(spark, tmp_path):
    text = "\N{BYTE ORDER MARK}meter_reading,note,timestamp,meter,building_id\r\nNaN,x,2016-01-01 05:00:00,1,7\r\n"
    assert collect_sorted(load_csv_readings(spark, tmp_path, text)) == [
        (7, 1, at("2016-01-01 05:00"), None)
    ]


def test_unnamed_index_column_is_ignored(spark, tmp_path):
    text = f",{HEADER}\n0,7,1,2016-01-01 05:00:00,2.5\n"
    assert collect_sorted(load_csv_readings(spark, tmp_path, text)) == [
        (7, 1, at("2016-01-01 05:00"), 2.5)
    ]


def test_error_names_missing_column(spark, tmp_path):
    with pytest.raises(ValueError, match=r"lacks the column\(s\) timestamp"):
        load_csv_readings(spark, tmp_path, "building_id,meter,time,meter_reading\n")


# These corrupt lines are synthetic test data.
@pytest.mark.parametrize(
    "line, complaint",
    [
        ("7,1,2016-02-30 00:00:00,1", "malformed time.*2016-02-30"),
        ("7,1,2016-02-01,1", "malformed time"),
        ("seven,1,2016-02-01 00:00:00,1", "MALFORMED"),
    ],
)
def test_read_fails_on_malformed_value(spark, tmp_path, line, complaint):
    with pytest.raises(Exception, match=complaint):
        load_csv_readings(spark, tmp_path, f"{HEADER}\n{line}\n").collect()


def test_read_fails_on_inconsistent_headers_across_files(spark, tmp_path):
    line = "7,1,2016-01-01 05:00:00,2.5"
    readings_df = load_csv_readings(
        spark,
        tmp_path,
        f"{HEADER}\n{line}",
        f"meter,building_id,timestamp,meter_reading\n{line}",
    )
    with pytest.raises(Exception, match="header does not conform"):
        readings_df.collect()


def test_read_table_resolves_file_name_aliases(spark, tmp_path):
    (tmp_path / "submission.csv").write_text("row_id,meter_reading\n3,1.5\n")
    assert collect_sorted(read_table(spark, str(tmp_path), "prior_forecasts")) == [
        (3, 1.5)
    ]
    with pytest.raises(FileNotFoundError, match="buildings"):
        read_table(spark, str(tmp_path), "buildings")


def test_load_restores_every_table_and_reports_column_stats(
    spark, realistic_tables, csv_tables, tmp_path
):
    stats_df = load_csv_inputs(spark, csv_tables, str(tmp_path))
    for name in CSV_INPUTS:
        assert_matches_sql(
            read_table(spark, str(tmp_path), name), f"FROM {name}", realistic_tables
        )
    stats_sql = " UNION ALL ".join(
        f"""SELECT '{name}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
                   count(*) - count({column}) AS n_null, count(DISTINCT {column}) AS n_distinct FROM {name}"""
        for name in CSV_INPUTS
        for column in SCHEMAS[name].names
    )
    assert_matches_sql(stats_df, stats_sql, realistic_tables)


def test_job_accepts_csv_inputs_and_overwrites_previous_output(
    spark, realistic_tables, csv_tables, tmp_path
):
    exploration_job(spark, realistic_tables, str(tmp_path))
    assert_matches_sql(
        exploration_job(spark, csv_tables, str(tmp_path)),
        EXPLORATION_JOB,
        realistic_tables,
    )
