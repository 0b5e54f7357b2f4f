"""Shared fixtures for the Spark session, data directories and catalog locations."""

import os
from pathlib import Path

import pytest

from aislewise.plans.load import LoadOptions, load_listings
from aislewise.plans.setup import import_tables
from aislewise.schemas import CATALOG_TABLES
from aislewise.session import build_session
from tests.support.awkward import make_edge_case_tables
from tests.support.tables import make_df, make_timestamp, write_data_folder

pytest.register_assert_rewrite("tests.support.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[4, 2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def data_dirs(sample_dir, tmp_path_factory) -> dict[str, str]:
    return {
        "sample": sample_dir,
        "awkward": write_data_folder(
            tmp_path_factory.mktemp("awkward"), **make_edge_case_tables()
        ),
        "empty": write_data_folder(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(params=["sample", "awkward", "empty"])
def any_dir(request, data_dirs) -> str:
    return data_dirs[request.param]


@pytest.fixture
def location(tmp_path) -> str:
    return str(tmp_path / "published")


@pytest.fixture
def store(spark, location):
    """Return a function that imports rows, keyed by table name, as the catalog at `location`."""

    def import_rows(**tables):
        dfs = {
            name: make_df(spark, name, tables.get(name, [])) for name in CATALOG_TABLES
        }
        return import_tables(spark, dfs, location)

    return import_rows


@pytest.fixture
def load(spark, location):
    """Return a function that loads raw listings into the catalog at `location`."""

    def load_rows(listings, run=None, on=20, **options):
        raw_df = make_df(spark, "raw_listings", listings)
        return load_listings(
            raw_df, location, LoadOptions(make_timestamp(on), **options), run
        )

    return load_rows


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)
