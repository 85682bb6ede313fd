import os
from datetime import date
from pathlib import Path

import pytest

from rollcall import Settings, build_session
from tests.schools import TINY_SCHOOL, generate_edge_case_school, write_school


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    options = {
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": (
            "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
            f"-Dderby.system.home={base_dir}"
        ),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        # Use a time zone far from UTC to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Marquesas",
    }
    session = build_session(4, options)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session options for one test and restore them afterwards."""
    original_values = {}

    def set_options(options):
        for key, value in options.items():
            original_values.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_options
    for key, value in original_values.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def data_dir():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def medium(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large(data_dir):
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_school(tmp_path_factory.mktemp("awkward"), generate_edge_case_school())


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_school(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def tiny(tmp_path_factory):
    return write_school(tmp_path_factory.mktemp("tiny"), TINY_SCHOOL)


@pytest.fixture(scope="session")
def tiny_settings():
    return Settings(
        run_date=date(2020, 8, 19), weeks=3, staff_roles=("teacher", "mentor")
    )
