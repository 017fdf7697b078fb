import os
from pathlib import Path

import pytest

from quoteflow.queries.workspace import Workspace
from quoteflow.session import build_session
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a SparkSession with a non-UTC time zone, tiny Arrow batches and a space in a path.

    None of these settings should affect the results.
    """
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared folder")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    }
    session = build_session("quoteflow-tests", "local[*]", conf)
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to run the tests on sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward.write_snapshot(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return awkward.write_snapshot(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def snapshot(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def work(spark):
    return Workspace(spark)


@pytest.fixture
def table(work):
    return work.price_table()
