import datetime as dt
import os
import tempfile

import pytest

from meteoflow.schemas import READINGS
from meteoflow.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        app_name="meteoflow-tests",
        **{"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="meteoflow-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="meteoflow-test-")


def reading(station, date, value, time="12:00:00", quality="G", loaded_at=None):
    d = dt.date.fromisoformat(date)
    if loaded_at is None:
        loaded_at = dt.datetime.combine(d, dt.time(23, 0))
    elif isinstance(loaded_at, str):
        loaded_at = dt.datetime.fromisoformat(loaded_at)
    return (station, d, time, value, quality, loaded_at)


@pytest.fixture
def readings(spark):
    def make(rows):
        return spark.createDataFrame([reading(*r) if not isinstance(r, dict) else reading(**r) for r in rows],
                                     READINGS)
    return make


@pytest.fixture
def station_table(spark):
    from meteoflow.schemas import STATIONS

    def make(rows):
        full = [(s, f"name {s}", 2.0, lat, lon, dt.datetime(1940, 1, 1), None, 100.0) for s, lat, lon in rows]
        return spark.createDataFrame(full, STATIONS)
    return make
