import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()

# Folder holding sf0.001, sf0.01 and sf0.1 (and the small dirty copy "odd").
DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    from gridpulse.session import build_session

    session = build_session(
        "local[4]", app_name="gridpulse-tests", shuffle_partitions=8,
        extra={
            "spark.sql.session.timeZone": "UTC",
            "spark.checkpoint.dir": tempfile.mkdtemp(prefix="run-", dir="/tmp"),
            "spark.driver.memory": "4g",
        })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")
