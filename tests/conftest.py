import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from caseworks.session import build_session

    scratch = tempfile.mkdtemp(prefix="caseworks-tests-")
    # Shuffle partitions default to 4; TEST_SHUFFLE_PARTITIONS runs the suite
    # with a production-like count instead.
    partitions = os.environ.get("TEST_SHUFFLE_PARTITIONS", "4")
    session = build_session(
        "local[4]",
        "caseworks-tests",
        **{
            "spark.sql.shuffle.partitions": partitions,
            "spark.default.parallelism": "4",
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root():
    return data_root()
