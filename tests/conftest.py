"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from ratelock import Feeds, Mart, build_session
from ratelock.mart.store import Layout
from tests.made_up import make_edge_case_feeds, write_feeds


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample feeds at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_folder(spark, tmp_path_factory) -> str:
    return write_feeds(tmp_path_factory.mktemp("awkward"), **make_edge_case_feeds())


@pytest.fixture(scope="session")
def awkward(spark, awkward_folder) -> Feeds:
    return Feeds(spark, awkward_folder)


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that appends rows to this test's feeds, one new file per named feed, and returns the feeds."""
    return lambda **rows_by_feed: Feeds(
        spark, write_feeds(tmp_path / "feeds", **rows_by_feed)
    )


@pytest.fixture
def mart(spark, tmp_path) -> Mart:
    return Mart(spark, str(tmp_path / "mart"))


@pytest.fixture
def filtered_mart(mart) -> Mart:
    """Return this test's mart with key filters enabled regardless of table size."""
    mart.store_layout(Layout(min_filtered_bytes=0))
    return mart


@pytest.fixture
def reopen(spark, mart):
    """Provide a function that simulates a restart by reopening the mart from disk under a new catalog name."""
    names = (f"{mart.name}_{i}" for i in range(100))
    return lambda: Mart(spark, mart.location, next(names))
