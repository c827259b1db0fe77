"""Shared test fixtures."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from ledgerloom.operators import keyed
from ledgerloom.sources.tables import Sources, read_sources
from ledgerloom.store.files import FileSystem
from tests.support import example
from tests.support.odd_tables import generate_edge_case_tables
from tests.support.session import LARGE_TABLE_SETTINGS, create_local_session
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    return create_local_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Path to realistic source tables for 700 members."""
    return _test_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_data_dir() -> str:
    """Path to a dataset ten times larger, enough to evaluate a model on held-out members."""
    return _test_data_path("sf0.1")


@pytest.fixture(scope="session")
def example_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("example"), **example.TABLES)


@pytest.fixture
def sources(spark, example_dir) -> Sources:
    """Source tables for the seven-member worked example."""
    return read_sources(spark, example_dir)


@pytest.fixture(scope="session")
def odd_rows() -> dict[str, list[dict]]:
    return generate_edge_case_tables()


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, odd_rows) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_rows)


@pytest.fixture
def set_option(spark) -> Iterator[Callable[[str, object], None]]:
    """Override Spark config values for one test."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(set_option, monkeypatch) -> None:
    """Force small tables through the large-table code paths."""
    for name, value in LARGE_TABLE_SETTINGS.items():
        set_option(name, value)
    monkeypatch.setattr(keyed, "MAX_BROADCAST_ROWS", 0)


@pytest.fixture(params=["small", "large"])
def at_any_size(request) -> None:
    """Run a test on both the small-table and large-table code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(params=["links", "moves"])
def on_any_file_system(request, monkeypatch) -> None:
    """Run a test on a mounted file system and on a simulated one without symlinks."""
    if request.param == "moves":
        monkeypatch.setattr(FileSystem, "local_path", lambda fs, path: None)


def _test_data_path(scale: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale}.", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))
