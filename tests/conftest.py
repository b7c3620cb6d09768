"""Shared fixtures for the Spark session and test data directories."""

import os
import shutil

import pytest

from crowdtape.session import build_session
from crowdtape.sources.schemas import INPUT_SCHEMAS
from crowdtape.storage.warehouse import Warehouse
from tests.odd_rows import generate_edge_case_tables
from tests.support import write_input_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to a sample forum dataset of about 1,000 posts and 7,000 comments."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def forum_dir(sample_dir, tmp_path_factory):
    """Copy the sample dataset and add several hundred edge-case rows."""
    data_dir = tmp_path_factory.mktemp("forum")
    for name in INPUT_SCHEMAS:
        (data_dir / f"{name}.parquet").mkdir()
        shutil.copyfile(
            f"{sample_dir}/{name}.parquet", data_dir / f"{name}.parquet/sample.parquet"
        )
    return write_input_tables(data_dir, **generate_edge_case_tables())


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test, then restore them."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
