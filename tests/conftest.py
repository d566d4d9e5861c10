import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from seriesflow.operators.skew import MAX_BROADCAST_BYTES, MIN_TASK_ROWS
from seriesflow.session import get_spark_session
from tests.support.odd_rows import make_edge_case_tables
from tests.support.tables import Tables, write_tables

# These thresholds let a few hundred rows exercise the code paths intended for billions.
TIGHT_LIMITS = {MIN_TASK_ROWS.key: "7", MAX_BROADCAST_BYTES.key: "0"}


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.001,awkward",
        help="What the queries run on: folders of TEST_DATA_DIR, 'awkward' or 'empty'.",
    )


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("tables").split(",")
        metafunc.parametrize("tables", dataset_names, indirect=True)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = get_spark_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "4g",
            # Skip checksum files, since Hadoop may spawn a process for every local file.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict], None]]:
    """Override Spark session options and restore them after the test."""
    original_conf = {}

    def set_options(options: dict) -> None:
        for key, value in options.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield set_options
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def tight_limits(configure) -> None:
    configure(TIGHT_LIMITS)


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> Tables:
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> Tables:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def given_tables() -> dict[str, Tables]:
    return {}


@pytest.fixture
def tables(request, given_tables) -> Tables:
    """Return the requested dataset. The edge-case dataset runs with ``TIGHT_LIMITS``."""
    name = request.param
    if name == "awkward":
        request.getfixturevalue("tight_limits")
    if name in ("awkward", "empty"):
        return request.getfixturevalue(name)
    if name not in given_tables:
        given_tables[name] = Tables(Path(os.environ["TEST_DATA_DIR"]) / name)
    return given_tables[name]
