"""Check that each job with a reference query in its companion SQL module matches DuckDB and uses scalable plans."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from meterflow.catalog import JOBS
from tests.comparison import assert_matches_sql
from tests.execution import (
    assert_scalable_plan,
    disable_broadcast_joins,
    on_every_write,
)


def get_reference_sql(job_name: str) -> str | None:
    module_name = f"{JOBS[job_name].__module__}_sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), job_name.upper(), None
    )


@pytest.fixture(
    scope="module", params=["realistic_tables", "awkward_tables", "empty_tables"]
)
def checks(request, spark):
    """Yield a future for each selected job's check. Checks run concurrently because small jobs are latency-bound."""
    data_dir = request.getfixturevalue(request.param)
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def check_job(job_name):
        result_df = JOBS[job_name](spark, data_dir)
        assert_scalable_plan(result_df)
        assert_matches_sql(result_df, get_reference_sql(job_name), data_dir)

    join_context = (
        disable_broadcast_joins(spark)
        if request.param == "awkward_tables"
        else nullcontext()
    )
    with join_context, on_every_write(
        lambda df, _: assert_scalable_plan(df)
    ), ThreadPoolExecutor(4) as pool:
        yield {
            params["name"]: pool.submit(check_job, params["name"])
            for params in selected_params
            if params["checks"] == request.param
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in JOBS if get_reference_sql(name)])
def test_job_matches_reference_sql(checks, name):
    checks[name].result()
