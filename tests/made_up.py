"""Synthetic input tables for tests. Rows are tuples in schema column order."""

import math
import os
import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterflow.schemas import WEATHER_MEASURES, SCHEMAS
from meterflow.sources.records import from_records

HOUR = timedelta(hours=1)
HEADER = "building_id,meter,timestamp,meter_reading"


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_df(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is either an input table name or a DDL string."""
    struct = SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return from_records(spark, [dict(zip(struct.names, row)) for row in rows], struct)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted by those columns with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return [tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()]


def add_file(
    data_dir: Path, name: str, rows: Sequence[tuple], days_old: int = 0
) -> None:
    """Append one Parquet file to a table, optionally backdating its mtime to simulate a copied backfill."""
    table_dir = Path(data_dir, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(SCHEMAS[name].names, row)) for row in rows]
    file = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(SCHEMAS[name])), file)
    os.utime(
        file, (file.stat().st_mtime - timedelta(days=days_old).total_seconds(),) * 2
    )


def write_tables(data_dir: Path, rows_by_table: Mapping[str, Sequence[tuple]]) -> str:
    """Write all input tables. Tables missing from ``rows_by_table`` are written empty."""
    for name in SCHEMAS:
        add_file(data_dir, name, rows_by_table.get(name, []))
    return str(data_dir)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate small tables with many nulls, duplicates, ties, unmatched keys and boundary timestamps."""
    rng = random.Random(7)
    past = _hours_around(
        "2016-02-29", "2016-03-13", "2016-05-20", "2016-10-01", "2016-11-06"
    )
    future = _hours_around("2017-01-01", "2017-03-12", "2018-03-12")
    series = [
        (42, 0),
        (42, 1),
        (104, 0),
        (104, 3),
        (105, 0),
        (127, 1),
        (1099, 2),
        (2**40, 0),
        (777, 0),
    ]

    def random_value():
        return rng.choice(
            [None, 0.0, -0.5, -1.0, -7.25, *(rng.uniform(1, 500) for _ in range(10))]
        )

    def add_jitter(ts):
        return (
            ts + timedelta(minutes=17, microseconds=250) if rng.random() < 0.05 else ts
        )

    readings = [
        (*key, add_jitter(ts), random_value())
        for key in series
        for ts in past
        if rng.random() < 0.6
    ]
    readings += rng.sample(readings, 80) + [
        (*row[:3], random_value()) for row in rng.sample(readings, 80)
    ]
    readings += [(42, 0, at("2016-10-01"), 3.5)] * 1500
    readings += [
        (300, 1, at("2016-03-12") + n * HOUR, 0.0)
        for n in range(100)
        if n not in (23, 48)
    ]
    readings += [
        (301, 9, at("2016-06-01"), None),
        (302, 0, at("2016-10-01 05:00"), 8.0),
    ]
    readings += [
        (building, 0, at("2016-05-20"), rng.uniform(50, 60))
        for building in range(400, 440)
    ]
    readings += [(440, 0, at("2016-05-20"), 1e30), (441, 0, at("2016-05-20"), 1e7)]

    request_keys = [
        (*key, add_jitter(ts))
        for key in [*series, (105, 2), (600, 0), (600, 7)]
        for ts in rng.sample(future, 60)
    ]
    request_keys += rng.sample(request_keys, 40)
    requests = [(3 * index + 2**33, *key) for index, key in enumerate(request_keys)]
    forecasts = [
        (row[0], random_value()) for row in requests[10:] + rng.sample(requests, 50)
    ]
    forecasts += [(5, 1.0), (5, None)] + [(requests[20][0], 2.0)] * 1500

    late_keys = [row[:3] for row in rng.sample(readings, 300)] + rng.sample(
        request_keys, 300
    )
    late_keys += rng.choices(late_keys, k=400)
    arrival_times = [at("2016-04-01") + n * 400 * HOUR for n in range(6)]
    late_readings = [
        (index, rng.choice(arrival_times), *key, random_value())
        for index, key in enumerate(late_keys)
    ]
    late_readings += rng.sample(late_readings, 100)

    tables = {
        "meter_readings": readings,
        "buildings": [
            (42, 0, "Teaching", 90_000, 1999.0, None),
            (104, 0, "teaching ", 0, None, 2.0),
            (105, 3, "", None, None, None),
            (127, 17, None, -1, 1901.0, 3.0),
            (300, 3, "\N{FULLWIDTH LATIN CAPITAL LETTER G}arage", 10, None, None),
            (302, 19, "\N{SCHOOL} Teaching", 10, None, None),
            (600, 70_000, 'Hall, "public"', 500, None, None),
            (1099, 5, "Zoo", 7, None, None),
            (2**40, 5, "Teaching", 12, None, None),
        ],
        "weather_train": _make_edge_case_weather(rng, past),
        "weather_test": _make_edge_case_weather(rng, future),
        "forecast_requests": requests,
        "prior_forecasts": forecasts,
        "late_readings": late_readings,
        "reading_files": [
            (index, f"export-{index % 5}.csv", text)
            for index, text in enumerate(make_corrupt_exports())
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def make_corrupt_exports() -> list[str]:
    """Return the contents of synthetic, deliberately corrupted meter export files."""
    valid_line = "7,0,2016-03-13 02:00:00,1.5"
    readings = [
        "12.",
        ".5",
        "+1e3",
        "-2E-2",
        "",
        "NaN",
        '""',
        "nan",
        "1e999",
        "Infinity",
        "0x1p3",
        "1d",
        ".",
        "1\t",
    ]
    times = [
        "2016-02-29 23:59:59",
        "2015-02-29 00:00:00",
        "2016-01-01 24:00:00",
        "2016-01-01 00:00:60",
    ]
    times += [
        "2016-1-01 00:00:00",
        "2016-01-01T00:00:00",
        "2016-01-01 00:00:00.0",
        "0000-01-01 00:00:00",
        "",
    ]
    ids = [
        "007,000000001",
        "9" * 18 + ",1",
        "9" * 19 + ",1",
        "1," + "1" * 10,
        "-1,0",
        "1.0,0",
        ",0",
    ]
    ids += ["\N{ARABIC-INDIC DIGIT ONE},0", '"1,0', '""1"",0', '" 1",0']
    return [
        "\n".join([HEADER, *(f"7,0,2016-01-01 00:00:00,{text}" for text in readings)]),
        "\n".join([HEADER, *(f"7,0,{text},1" for text in times)]),
        "\n".join([HEADER, *(f"{text},2016-01-01 00:00:00,1" for text in ids)]),
        f"\N{BYTE ORDER MARK}{HEADER}\r\n{valid_line}\r\n\r\n{HEADER}\r\n \r\n{valid_line}\r\r\n{valid_line},\r\n{valid_line}\r",
        'note, "meter_reading" ,timestamp,meter,,building_id\nx, "2.5" ,"2016-06-01 10:00:00", 1 ,,"8"',
        f'note,{HEADER}\n"a,b",{valid_line}',
        f"\n{HEADER}\n{valid_line}\n",
        f"{HEADER},meter\n{valid_line},0\n",
        f"{HEADER.upper()}\n{valid_line}\n",
        f"\N{BYTE ORDER MARK}\N{BYTE ORDER MARK}{HEADER}\n{valid_line}\n",
        f"{valid_line}\n{valid_line}\n",
        "\n".join([HEADER, *[valid_line] * 1200, "7,0,2016-0"]),
        f"{HEADER}\n",
        "\n\n",
        "",
    ]


def true_label(building: int, meter: int, ts: datetime) -> float:
    """Return the ground truth for ``make_learnable_tables``: a base level plus working-hour and cooling effects."""
    return 2 + building % 5 + meter * _temperature(ts) / 20 + (8 <= ts.hour < 18)


def make_learnable_tables() -> dict[str, list[tuple]]:
    """Generate tables whose readings follow ``true_label`` with slight noise and two anomalies that cleaning removes."""
    rng = random.Random(11)
    past = [
        datetime(2016, month, 10, hour)
        for month in range(1, 13)
        for hour in range(0, 24, 2)
    ]
    future = [ts.replace(year=2017) for ts in past]
    series = [
        (building, meter) for building in (100, 101, 202, 203, 204) for meter in (0, 1)
    ]

    def make_reading(building, meter, ts):
        if building <= 104 and meter == 0 and ts < at("2016-05-20"):
            return 0.0
        return math.expm1(true_label(building, meter, ts) + rng.gauss(0, 0.1))

    def make_weather(times):
        return [
            (site, ts, _temperature(ts), rng.choice([None, 4.0]), 1.0)
            for site in (0, 1)
            for ts in times
        ]

    readings = [(*key, ts, make_reading(*key, ts)) for key in series for ts in past]
    readings += [(1099, 0, ts, 1e7) for ts in past] + [
        (202, 0, past[0], None),
        (202, 0, past[1], -3.0),
    ]
    request_keys = [
        (*key, ts)
        for key in [*series, (1099, 0), (999, 0), (205, 3)]
        for ts in future[::5]
    ]
    request_keys += [request_keys[0], (202, 0, at("2019-01-01 00:30"))]
    buildings = [
        (building, int(building > 104), "Office", 10 * building)
        for building in (100, 101, 202, 203, 1099)
    ]
    return {
        "meter_readings": readings,
        "buildings": [*buildings, (204, 1, None, None), (205, 30, "Depot", 5)],
        "weather_train": make_weather(past),
        "weather_test": make_weather(future + future[:3]),
        "forecast_requests": [(index, *key) for index, key in enumerate(request_keys)],
        "late_readings": [
            (index, key[2], *key, make_reading(*key))
            for index, key in enumerate(request_keys)
        ],
    }


def assert_accurate_forecasts(forecasts_df: DataFrame) -> None:
    """Assert that each learnable request has one valid forecast, close to ``true_label`` for known meters."""
    requests = make_learnable_tables()["forecast_requests"]
    forecasts = collect_sorted(forecasts_df, "row_id", "meter_reading")
    assert [forecast[0] for forecast in forecasts] == [
        request[0] for request in requests
    ]
    assert all(0 <= value < math.inf for _, value in forecasts)

    distinct = {
        (request[1:], value) for request, (_, value) in zip(requests, forecasts)
    }
    assert len(distinct) == len(dict(distinct)) < len(requests)
    errors = [
        math.log1p(value) - true_label(*key) for key, value in distinct if key[0] <= 204
    ]
    assert math.hypot(*errors) / math.sqrt(len(errors)) < 0.3


def _temperature(ts: datetime) -> float:
    return 30.0 - 4 * abs(ts.month - 7)


def _hours_around(*days: str) -> list[datetime]:
    return [at(day) + offset * HOUR for day in days for offset in range(-20, 20)]


def _make_edge_case_weather(
    rng: random.Random, hours: Sequence[datetime]
) -> list[tuple]:
    def make_measurement(site, ts, index):
        is_missing_all_day = (site + ts.day + index) % 3 == 0 or (site, index) in (
            (0, 4),
            (17, 1),
            (70_000, 3),
        )
        return (
            None
            if is_missing_all_day or rng.random() < 0.2
            else rng.randrange(-40, 120) / 4
        )

    def make_row(site, ts):
        return (
            site,
            ts,
            *[
                make_measurement(site, ts, index)
                for index in range(len(WEATHER_MEASURES))
            ],
        )

    rows = [
        make_row(site, ts)
        for site in (0, 3, 17, 70_000)
        for ts in hours
        if rng.random() < 0.8
    ]
    rows += rng.sample(rows, 20) + [
        make_row(*sampled_row[:2]) for sampled_row in rng.sample(rows, 20)
    ]
    return [
        *rows,
        make_row(3, hours[0] - HOUR / 2),
        make_row(0, hours[5] + timedelta(minutes=17, microseconds=250)),
    ]
