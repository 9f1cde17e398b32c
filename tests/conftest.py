"""Shared fixtures for the Spark session and the extract directories."""

import os

import pytest

from retailmart.session import get_session
from retailmart.storage.warehouse import Warehouse
from tests.support.odd_data import generate_edge_case_extracts, write_extracts

SETTINGS = {
    "spark.driver.memory": "4g",
    # The many small queries run faster with small memory pages and the optimizing JIT disabled.
    "spark.buffer.pageSize": "1m",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.sql.shuffle.partitions": "3",
    # A time zone far from UTC with daylight saving time exposes time-zone-dependent results.
    "spark.sql.session.timeZone": "Pacific/Auckland",
}


@pytest.fixture(scope="session")
def spark():
    session = get_session("local[*]", SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of realistic extracts with a few thousand orders."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    """Directory of extracts ten times the size of ``sample_dir``, for estimates and models."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Directory of small edge-case extracts with many nulls, ties, conflicts and extreme values."""
    return write_extracts(tmp_path_factory.mktemp("odd"), generate_edge_case_extracts())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Directory of empty extracts."""
    return write_extracts(tmp_path_factory.mktemp("empty"), {})
