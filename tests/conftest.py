import os
import tempfile

import pytest

from basinframe.session import build_session, ensure_checkpoint_dir


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[*]", app_name="basinframe-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "6g"})
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="basinframe-test-ckpt-"))
    yield session


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd; it is always named by the environment."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR names no folder of stored tables")
    return root


@pytest.fixture(scope="session")
def tables_root():
    return data_root()
