import os
import tempfile

import pytest

from feedlens.session import build_session


@pytest.fixture(scope="session")
def spark():
    warehouse = tempfile.mkdtemp(prefix="feedlens-test-")
    s = build_session("local[4]", "feedlens-tests", shuffle_partitions=8,
                      extra={"spark.ui.showConsoleProgress": "false", "spark.feedlens.warehouse.dir": warehouse})
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_dir):
    return os.path.join(data_dir, "sf0.001")
