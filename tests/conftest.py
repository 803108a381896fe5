import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from patronage.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="patronage-tests-")
    session = build_session(
        "local[*]",
        shuffle_partitions=8,
        conf={
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
            "spark.patronage.output.dir": os.path.join(scratch, "tables"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
