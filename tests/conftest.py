import os
from pathlib import Path

import pytest

from chartloom import Store, build_session
from chartloom.toolkit.skew import HOT_KEY_SETTING
from tests.awkward import make_edge_case_tables
from tests.support import setting, write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--scale",
        default="sf0.001",
        help="the folder under TEST_DATA_DIR that jobs are compared on",
    )
    parser.addoption(
        "--odd-seed",
        type=int,
        default=1,
        help="the seed of the generated tables of odd rows",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        # Use a time zone with daylight saving time to expose time-zone-dependent results.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root, request):
    return str(data_root / request.config.getoption("--scale"))


@pytest.fixture(scope="session")
def awkward_rows(request):
    return make_edge_case_tables(request.config.getoption("--odd-seed"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, awkward_rows):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_rows)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, awkward_rows):
    """Return a data directory in which only the experiments table has rows."""
    return write_tables(
        tmp_path_factory.mktemp("empty"), experiments=awkward_rows["experiments"]
    )


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "output")


@pytest.fixture
def many_hot_keys(spark):
    """Treat every key with more than three rows as hot, so that small tables exercise skew handling."""
    with setting(spark, HOT_KEY_SETTING, 3):
        yield
