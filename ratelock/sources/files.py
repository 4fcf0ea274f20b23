"""Hadoop file system utilities and shared scratch folder management."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, closing, contextmanager
from contextvars import ContextVar
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace, xxhash64

from ratelock.session import temporary_conf_default, is_local

FILE_METADATA_COLUMNS = ("file_path", "file_size", "file_modification_time")

_active_scratch_scope: ContextVar[ExitStack | None] = ContextVar(
    "scratch_scope", default=None
)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_children(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a folder's direct children, skipping names starting with `_` or `.`. A missing folder yields nothing."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        for status in file_system.listStatus(hadoop_path):
            if not status.getPath().getName().startswith(("_", ".")):
                yield status.getPath().toString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def write_text(
    spark: SparkSession, path: str, text: str, overwrite: bool = False
) -> None:
    """Write a small text file. Fail if it already exists, unless `overwrite` is set."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, overwrite)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or folder tree in bytes, or 0 if the path does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        file_system.getContentSummary(hadoop_path).getLength()
        if file_system.exists(hadoop_path)
        else 0
    )


def file_metadata_exprs() -> list[Column]:
    """Return expressions that select `FILE_METADATA_COLUMNS` from a file source's `_metadata` column."""
    return [col(f"_metadata.{name}") for name in FILE_METADATA_COLUMNS]


def file_id() -> Column:
    """Return a hash of `FILE_METADATA_COLUMNS` that identifies a file. An overwritten file gets a new ID.

    Computing the hash costs more than reading a row, so group by the metadata columns first.
    """
    path_column, *other_columns = FILE_METADATA_COLUMNS
    return xxhash64(regexp_replace(path_column, "^[^/]*/+", ""), *other_columns).alias(
        "file_id"
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the `file_id` and `path` of the files currently in a folder, without opening them."""
    if not exists(spark, folder):
        return spark.range(0).select(col("id").alias("file_id"), lit("").alias("path"))
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    return files.select(*file_metadata_exprs()).select(
        file_id(), col("file_path").alias("path")
    )


def read_files(
    rows: DataFrame, folder: str, paths: Sequence[str], *extra_columns: Column
) -> DataFrame:
    """Read a subset of a folder's `list_files` paths using the schema of `rows`, adding any `extra_columns`."""
    if not paths:
        return rows.limit(0)
    reader = rows.sparkSession.read.schema(rows.schema)
    file_system, base_path = _resolve_hadoop_path(rows.sparkSession, folder)
    # A feed may be a single file, which has no partition columns and which Spark rejects as a `basePath`.
    if file_system.getFileStatus(base_path).isDirectory():
        reader = reader.option("basePath", folder)
    return reader.parquet(*map(unquote, paths)).select(*rows.columns, *extra_columns)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


class ManagedFolder:
    """A uniquely named folder created by this run. Deletion is restricted to folders created this way."""

    def __init__(
        self, spark: SparkSession, parent: str, prefix: str = "ratelock"
    ) -> None:
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self._file_system, self._folder = _resolve_hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._folder)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._file_system.delete(self._folder, True)

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion when the application exits."""
        self._file_system.deleteOnExit(self._folder)


def _get_shared_folder(spark: SparkSession) -> str:
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not folder and is_local(spark):
        folder = os.environ.get("RATELOCK_LOCAL_SCRATCH")
    if not folder:
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Make a new folder inside `spark.checkpoint.dir`. It goes with its `scratch_scope` or the application."""
    folder = ManagedFolder(spark, _get_shared_folder(spark))
    scope = _active_scratch_scope.get()
    if scope is None:
        folder.remove_at_exit()
    else:
        scope.callback(folder.remove)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders created in this context so they do not accumulate in long-running jobs."""
    with ExitStack() as scope:
        scope.callback(_active_scratch_scope.reset, _active_scratch_scope.set(scope))
        yield


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so it is computed once and survives executor loss.

    Upstream shuffle files are no longer needed after the write, so eager shuffle cleanup is enabled by default.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    with temporary_conf_default(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    ):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
