"""Shared fixtures for the Spark session and sample tables."""

import os
from pathlib import Path

import pytest

from seatpost.operators.slices import MIN_ROWS_SETTING
from seatpost.session import build_session, overridden
from tests.odd_tables import EdgeCaseTableGenerator
from tests.rig import StreamHarness
from tests.support import write_tables

LARGE_TABLE_CONF = {
    MIN_ROWS_SETTING: "10",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.log.level": "ERROR",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def tiny_slices(spark):
    """Lower the hot-key threshold so that small groups exercise skew handling."""
    with overridden(spark, {MIN_ROWS_SETTING: "3"}):
        yield


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    """Write small edge-case tables and return their directory."""
    return write_tables(
        tmp_path_factory.mktemp("odd"), **EdgeCaseTableGenerator(seed=1).all()
    )


def each_data_dir(request, spark, samples):
    """Yield the sample directory, or the edge-case directory with large-input query plans forced."""
    if request.param == "sample":
        yield str(samples / "sf0.01")
    else:
        with overridden(spark, LARGE_TABLE_CONF):
            yield request.getfixturevalue("odd_dir")


data_dir = pytest.fixture(each_data_dir, name="data_dir", params=["sample", "odd"])
module_data_dir = pytest.fixture(
    each_data_dir, name="module_data_dir", params=["sample", "odd"], scope="module"
)


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def rig(spark, out_dir) -> StreamHarness:
    return StreamHarness(spark, out_dir)
