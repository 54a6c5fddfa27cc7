import os
from pathlib import Path

import pytest
from meterflow.session import build_session
from meterflow.sources.folders import materialize
from tests import made_up
from tests.execution import disable_broadcast_joins


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "3",
        "spark.driver.memory": "4g",
        # Tests run many short queries, for which the JVM's optimizing JIT compiler costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a time zone with daylight saving, so that any dependence on the session time zone fails a test.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def no_broadcasts(spark):
    with disable_broadcast_joins(spark):
        yield


@pytest.fixture(scope="session")
def realistic_tables() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def learnable_tables(tmp_path_factory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("learnable"), made_up.make_learnable_tables()
    )
