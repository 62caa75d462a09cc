"""Shared fixtures for the Spark session and input data directories."""

import os
from pathlib import Path

import pytest

from reelforge.operators.joins import HOT_KEY_SETTING
from reelforge.session import build_session
from tests import awkward_data
from tests.support import write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--sample",
        help="compare every job with its SQL on this folder under TEST_DATA_DIR and on empty "
        "tables, as well as on the awkward tables",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        # Allow two attempts per task, so that tests can inject a failure into the first.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.maxMetadataStringLength": "1000",
            # Use a large UTC offset to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that sets Spark config values, which are unset after the test."""
    overridden_keys = set()

    def set_config(settings):
        overridden_keys.update(settings)
        for key, value in settings.items():
            spark.conf.set(key, value)

    yield set_config
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def as_if_large(configure):
    """Force large-table code paths: disable auto-broadcast and lower the hot-key threshold."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1", HOT_KEY_SETTING: "4"})


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root, pytestconfig):
    return str(data_root / (pytestconfig.getoption("--sample", None) or "sf0.001"))


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward_data.generate_tables()
    )


@pytest.fixture
def awkward_dir(awkward_tables, as_if_large):
    return awkward_tables


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
