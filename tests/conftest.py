import os

import pytest

from barlytics.operators.skew import MIN_SLICE_ROWS_SETTING
from barlytics.session import build_session, fallback_settings
from tests import odd_market


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    odd_market.write(data_dir)
    return str(data_dir)


@pytest.fixture
def sliced(spark):
    """Lower the hot-key threshold so small inputs exercise the salted and sliced plans."""
    with fallback_settings(spark, {MIN_SLICE_ROWS_SETTING: "2"}):
        yield
