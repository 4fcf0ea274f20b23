"""Tests for SparkSession configuration on a cluster."""

import pytest

from ratelock import session
from tests.support import setting

LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@pytest.fixture
def on_cluster(spark, monkeypatch):
    """Yield a simulated cluster session with file listing parallelism unset."""
    monkeypatch.setattr(session, "is_local", lambda _: False)
    with setting(spark, LISTING_PARALLELISM_KEY, "1"):
        spark.conf.unset(LISTING_PARALLELISM_KEY)
        yield spark


def test_listing_parallelism_defaults_to_core_count_with_minimum(on_cluster):
    cores = on_cluster.sparkContext.defaultParallelism
    assert int(
        session.configure_session(on_cluster).conf.get(LISTING_PARALLELISM_KEY)
    ) == max(cores, 16)


def test_explicit_listing_parallelism_is_preserved(on_cluster):
    on_cluster.conf.set(LISTING_PARALLELISM_KEY, "500")
    assert (
        session.configure_session(on_cluster).conf.get(LISTING_PARALLELISM_KEY) == "500"
    )
