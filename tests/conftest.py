"""Fixtures for the shared local Spark session and the sample data directories."""

import os
from pathlib import Path

import pytest

from letmill.session import build_session

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Results must not depend on the session time zone, so run the tests in one with daylight saving time.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tables_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the samples sf0.001 and sf0.01.",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(tables_root):
    return str(tables_root / "sf0.001")


@pytest.fixture(
    scope="session", params=os.environ.get("TEST_DATA_SETS", "sf0.01").split(",")
)
def data_dir(request, tables_root):
    """Return a sample dataset's directory, parametrized over `TEST_DATA_SETS`."""
    return str(tables_root / request.param)
