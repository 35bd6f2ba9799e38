import os
from pathlib import Path

import pytest

from foldsmith.operators.joins import BROADCAST_SETTING
from foldsmith.session import build_session
from tests import odd_rows
from tests.support import write_workspace


def pytest_addoption(parser):
    parser.addoption(
        "--tables", default="sf0.01", help="the folder in TEST_DATA_DIR to test on"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(request):
    return str(
        Path(
            os.environ["TEST_DATA_DIR"], request.config.getoption("--tables", "sf0.01")
        )
    )


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_workspace(tmp_path_factory.mktemp("odd"), **odd_rows.build_tables())


@pytest.fixture
def no_broadcasts(spark):
    """Disable broadcast joins and AQE coalescing of small shuffle partitions."""
    settings = {
        BROADCAST_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
