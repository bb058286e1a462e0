from __future__ import annotations

import os
from contextlib import ExitStack

import pytest

from starcast.session import session_builder, session_setting
from starcast.sources.storage import Folder
from tests.support import large_scale_paths, edge_case_rows, write_tables


@pytest.fixture(scope="session")
def spark():
    builder = session_builder("starcast-tests").master("local[*]")
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "4g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Table timestamps are timezone-naive, so results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = builder.config(map=settings).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Return the path of a dataset with enough ratings for a model to outperform the mean baseline."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **edge_case_rows())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path / "output"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test."""
    with ExitStack() as stack:
        yield lambda name, value: stack.enter_context(
            session_setting(spark, name, value)
        )


@pytest.fixture
def as_if_large(spark):
    with large_scale_paths(spark):
        yield
