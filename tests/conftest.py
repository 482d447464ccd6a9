import os
import tempfile

import duckdb
import pytest

from skyledger.session import build_session, ensure_checkpoint_dir

# Folder holding the sf0.001, sf0.01 and sf0.1 table folders (and the odd copy).
DATA_ROOT = os.environ["TEST_DATA_DIR"]
RAW_TABLES = ["business", "review", "reviewer", "weather_station", "daily_temperature",
              "daily_precipitation"]


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", app_name="skyledger-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "8g",
                                   "spark.ui.showConsoleProgress": "false"})
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="skyledger-ckpt-"))
    session.conf.set("skyledger.warehouse.dir", tempfile.mkdtemp(prefix="skyledger-wh-"))
    yield session
    session.stop()


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="skyledger-test-")


def duck_for(folder: str):
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck_sf001():
    return duck_for(data_dir("sf0.01"))


@pytest.fixture(scope="session")
def duck_odd():
    return duck_for(data_dir("odd"))
