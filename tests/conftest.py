import os
import tempfile

import pytest

from cohortlab.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="cohortlab-tests-")
    session = build_session(master="local[*]", shuffle_partitions=8,
                            extra={"spark.ui.showConsoleProgress": "false", "spark.checkpoint.dir": scratch,
                                   "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]
