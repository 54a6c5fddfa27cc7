import pytest

from meterflow.jobs.ingest import ingest_reading_files
from meterflow.jobs.ingest_sql import QUARANTINE_READING_LINES
from meterflow.operators.export_lines import (
    LINES_PER_CHUNK,
    select_accepted_lines,
    parse_exports,
    rejected,
)
from tests.comparison import assert_matches_sql
from tests.execution import eight_partitions, largest_partition
from tests.made_up import HEADER, at, make_df, collect_sorted

VALID_LINE = "7,0,2016-03-13 02:00:00,1.5"


def parse_export_text(spark, text):
    return parse_exports(make_df(spark, "reading_files", [(1, "export.csv", text)]))


def test_fields_are_matched_by_header_trimmed_and_unquoted(spark):
    text = '\N{BYTE ORDER MARK}"meter_reading", timestamp,x,meter,building_id\r\n\r\n".5" ,2016-01-02 03:00:00,,01, "8"'
    assert collect_sorted(select_accepted_lines(parse_export_text(spark, text))) == [
        (1, 3, 8, 1, at("2016-01-02 03:00"), 0.5)
    ]


def test_rejection_reason_is_first_failed_check(spark):
    # These corrupt lines are synthetic test data.
    reasons = {
        "x,0,never": "field_count",
        "x,0,never,much": "id",
        HEADER: "id",
        "7,0,2015-02-29 00:00:00,much": "timestamp",
        "7,0,2016-02-29 00:00:00,1e999": "reading",
        f"{VALID_LINE}\r": "reading",
    }
    lines_df = parse_export_text(spark, "\n".join([HEADER, VALID_LINE, *reasons]))
    assert dict(collect_sorted(rejected(lines_df), "line_text", "reason")) == reasons
    assert collect_sorted(select_accepted_lines(lines_df), "line_no") == [(2,)]


@pytest.mark.parametrize(
    "header",
    [VALID_LINE, HEADER.title(), f"{HEADER},meter", "building_id,meter,timestamp"],
)
def test_invalid_header_rejects_entire_file(spark, header):
    assert collect_sorted(
        parse_export_text(spark, f"{header}\n{VALID_LINE}\n"), "line_no", "reason"
    ) == [(1, "header"), (2, "header")]


def test_large_file_is_fully_parsed_across_partitions(spark):
    count = 60 * LINES_PER_CHUNK
    with eight_partitions(spark):
        lines_df = select_accepted_lines(
            parse_export_text(spark, "\n".join([HEADER, *[VALID_LINE] * count]))
        )
    assert collect_sorted(lines_df, "line_no") == [
        (line_no,) for line_no in range(2, count + 2)
    ]
    assert largest_partition(lines_df) < count / 3


def test_ingest_writes_quarantine_table(spark, awkward_tables, tmp_path):
    ingest_reading_files(spark, awkward_tables, str(tmp_path))
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine.parquet"))
    assert_matches_sql(quarantine_df, QUARANTINE_READING_LINES, awkward_tables)
