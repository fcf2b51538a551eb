"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from changeloom.operators.lookups import SKEW_THRESHOLD_CONF
from changeloom.session import get_or_create_session
from tests.support.logs import write_logs
from tests.support.odd_logs import make_edge_case_logs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_or_create_session(
        "changeloom tests",
        {
            "spark.master": "local[8]",
            "spark.driver.memory": "6g",
            # The suite's many query plans would fill the default code cache, disabling the JIT.
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a large UTC offset to verify that results do not depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def crowded_spark(spark):
    """A session that treats keys with more than 12 rows as skewed."""
    session = spark.newSession()
    session.conf.set(SKEW_THRESHOLD_CONF, "12")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Path to the smallest registry log dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.001", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_logs():
    """Small edge-case logs, as lists of records keyed by log name."""
    return make_edge_case_logs(seed=7)


@pytest.fixture(scope="session")
def odd_dir(odd_logs, tmp_path_factory):
    """A data directory containing the edge-case logs."""
    return write_logs(tmp_path_factory.mktemp("odd"), **odd_logs)


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir"])
def data_dir(request):
    """A data directory, parametrized over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def out(tmp_path):
    """An output path that does not exist yet."""
    return str(tmp_path / "out")
