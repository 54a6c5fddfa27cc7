import inspect

import pytest

from meterflow import cli
from meterflow.catalog import JOBS
from meterflow.ml.settings import FULL, QUICK
from tests.made_up import HOUR, at, collect_sorted, write_tables


@pytest.fixture
def data_dir(tmp_path):
    rows = [
        (building, 1, at("2016-06-01") + hours * HOUR, 0.0)
        for building in (5, 1099)
        for hours in (0, 3)
    ]
    return write_tables(tmp_path / "in", {"meter_readings": rows})


def test_every_job_has_help_text(capsys):
    parser = cli.build_parser()
    for name in JOBS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert JOBS[name].__doc__.split()[0] in capsys.readouterr().out


def test_report_accepts_options_and_is_written_under_its_name(
    spark, data_dir, tmp_path, capsys
):
    cli.main(
        [
            "preview_readings",
            data_dir,
            "--output",
            str(tmp_path),
            "--outlier-building",
            "5",
            "--count",
            "1",
        ]
    )
    assert "1099" in capsys.readouterr().out
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "preview_readings.parquet")), "building_id"
    ) == [(1099,)]


def test_job_writes_its_own_outputs(spark, data_dir, tmp_path):
    cli.main(
        [
            "stream_stuck_meters",
            data_dir,
            "--output",
            str(tmp_path),
            "--stuck-hours",
            "3",
            "--max-files",
            "1",
        ]
    )
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "meter_status.parquet")), "is_stuck"
    ) == [(True,), (True,)]


def test_training_jobs_default_to_full_effort():
    efforts = [inspect.signature(job).parameters.get("effort") for job in JOBS.values()]
    assert {effort.default for effort in efforts if effort} == {FULL}


def test_reduced_training_settings_are_logged(caplog):
    FULL.for_ensemble(), FULL.for_baseline(), FULL.for_trial()
    assert not caplog.text
    QUICK.for_ensemble()
    assert "max_rounds 5 instead of 1000, num_leaves 256 instead of 1280" in caplog.text


def test_sites_option_is_passed_to_repair_weather(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", {"weather_train": [(3, at("2016-06-01"), 1.0)]}
    )
    cli.main(
        ["repair_weather", data_dir, "--output", str(tmp_path), "--sites", "40-41"]
    )
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "repair_weather.parquet")), "site_id"
    ) == [(3,), (40,), (41,)]
