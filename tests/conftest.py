import os
import tempfile
import time

import pytest

from kraal.session import build_session

# Timestamps collected into Python are rendered in the process time zone: use UTC.
os.environ["TZ"] = "UTC"
time.tzset()

RAW_TABLES = ("load_list", "load_audit", "calendar_days", "park_zones", "park_rangers",
              "incident_batches", "patrol_batches", "landing_files", "landing_lines")


def data_dir(name: str) -> str:
    """Folder of one test scale (sf0.001, sf0.01, sf0.1) or the odd-rows copy."""
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="kraal-test-")
    session = build_session("kraal-tests", master="local[*]", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": scratch,
                                   "spark.driver.memory": "8g",
                                   "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")


@pytest.fixture(scope="session")
def medium():
    return data_dir("sf0.01")
