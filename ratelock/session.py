"""Spark session configuration that the library relies on."""

from __future__ import annotations

import os
import secrets
import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from pathlib import Path

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_CONCURRENT_STEPS = 8

# Few executor cores may have registered by the time the session is configured.
_MIN_LISTING_TASKS = 16

# Number of active `temporary_conf_default` contexts per session and config key, across all threads.
_conf_ref_counts: Counter[tuple[int, str]] = Counter()
_ref_count_lock = threading.Lock()

_DEFAULTS = {
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Small shuffles fan out to a row or a file per day, so avoid coalescing them into a single task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    # Streaming state holds one row per rate lock, which does not fit on the JVM heap for a large book.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _local_mode_defaults(cores: int) -> dict[str, str]:
    """Return parallelism and split sizes tuned for the local cores, since Spark's defaults target a cluster."""
    return {
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    }


def _cluster_defaults(cores: int) -> dict[str, str]:
    """Return a cap on file listing tasks. With Spark's default of one task per path, startup overhead dominates."""
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            max(cores, _MIN_LISTING_TASKS)
        )
    }


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def set_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> None:
    """Apply defaults for config keys that are not already set on the session."""
    for name, value in defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


@contextmanager
def temporary_conf_default(
    spark: SparkSession, name: str, value: str
) -> Iterator[None]:
    """Apply a default to an unset config key until the last overlapping context for that key exits."""
    key = (id(spark), name)
    with _ref_count_lock:
        is_managed = key in _conf_ref_counts or spark.conf.get(name, None) is None
        if is_managed:
            if key not in _conf_ref_counts:
                spark.conf.set(name, value)
            _conf_ref_counts[key] += 1
    try:
        yield
    finally:
        with _ref_count_lock:
            if is_managed:
                _conf_ref_counts[key] -= 1
                if not _conf_ref_counts[key]:
                    del _conf_ref_counts[key]
                    spark.conf.unset(name)


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], object]]
) -> list:
    """Run small, independent steps concurrently to improve cluster utilization, and return their results."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add the package to local workers' PYTHONPATH so it need not be installed. On a cluster, use `--py-files`."""
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).resolve().parents[1]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(filter(None, dict.fromkeys(paths)))


def configure_session(spark: SparkSession) -> SparkSession:
    """Set the session time zone to UTC, which all business dates use, and apply defaults for unset config keys."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    # Randomize the attempt ID so that an append does not also commit files left behind by a killed run.
    defaults = _DEFAULTS | {
        "mapreduce.job.application.attempt.id": str(1 + secrets.randbelow(2**30))
    }
    cores = spark.sparkContext.defaultParallelism
    defaults |= (
        _local_mode_defaults(cores) if is_local(spark) else _cluster_defaults(cores)
    )
    set_defaults(spark, defaults)
    return spark


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. If `master` is omitted, the launcher's setting is used."""
    builder = (
        SparkSession.builder.appName("ratelock")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config(map=dict(settings or {}))
    )
    if master:
        builder = builder.master(master)
    return configure_session(builder.getOrCreate())
