"""Read text files from a landing folder as numbered lines or CSV tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    when,
)
from pyspark.sql.types import StructType

from ratelock.sources.feeds import SCHEMAS, MissingInputError
from ratelock.sources.files import exists, materialize

# Source metadata of a landed line. When lines describe the same record, the last in this sort order is kept.
LINE_ORDER = ("landed_ts", "file_name", "line_no")


def read_landing_folder(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """Read the lines of every file in `<folder>/<feed>` into the `landed_files` schema.

    Large files are read in multiple splits. Lines are numbered within each split and then offset by
    the line count of the preceding splits, so no task has to read a whole file.
    """
    path = f"{folder}/{feed}"
    if not exists(spark, path):
        raise MissingInputError(f"Missing landing folder: {path}")
    split_keys = ["file_name", "split_start"]
    lines = materialize(
        spark.read.text(path).select(
            concat(lit(f"{feed}/"), "_metadata.file_name").alias("file_name"),
            col("_metadata.file_block_start").alias("split_start"),
            col("_metadata.file_modification_time").alias("landed_ts"),
            monotonically_increasing_id().alias("position"),
            col("value").alias("line_text"),
        )
    )
    cumulative_lines = F.sum("n_lines").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    offsets = (
        lines.groupBy(*split_keys)
        .agg(count("*").alias("n_lines"), F.max("position").alias("last_position"))
        .select(*split_keys, (cumulative_lines - col("last_position")).alias("shift"))
    )
    return lines.join(offsets, split_keys).select(
        "file_name",
        (col("position") + col("shift")).alias("line_no"),
        lit(feed).alias("feed"),
        "landed_ts",
        "line_text",
    )


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Drop duplicate landed lines. The shuffle also parallelizes parsing, even with few input files."""
    return lines.distinct()


def to_records(
    lines: DataFrame, reject_reason: Column, *fields: Column | str
) -> DataFrame:
    """Select parsed fields with source metadata and a `reject_reason`. Only rejected lines keep `line_text`."""
    return lines.withColumn("reject_reason", reject_reason).select(
        "feed",
        *LINE_ORDER,
        "reject_reason",
        when(col("reject_reason").isNotNull(), col("line_text")).alias("line_text"),
        *fields,
    )


def filter_accepted(records: DataFrame) -> DataFrame:
    """Return the records that passed validation."""
    return records.where(col("reject_reason").isNull()).drop(
        "feed", "reject_reason", "line_text"
    )


def filter_rejected(records: DataFrame) -> DataFrame:
    """Return the rejected lines with their source metadata, reject reason and raw text."""
    return records.where(col("reject_reason").isNotNull()).select(
        "feed", *LINE_ORDER, "reject_reason", "line_text"
    )


def read_csv(
    spark: SparkSession, path: str, schema_ddl: str | None = None
) -> DataFrame:
    """Read a CSV file with a header, failing on any malformed line.

    Columns are matched to `schema_ddl` by name, and those missing from the header are filled with nulls.
    The schema is inferred only if `schema_ddl` is not provided.
    """
    if not exists(spark, path):
        raise MissingInputError(f"Missing CSV file: {path}")
    reader = spark.read.options(header=True, escape='"', mode="FAILFAST")
    if schema_ddl is None:
        return reader.csv(path, inferSchema=True)
    schema = StructType.fromDDL(schema_ddl)
    header = reader.csv(path).columns
    unknown_columns = [name for name in header if name not in schema.names]
    if unknown_columns:
        raise ValueError(
            f"{path} has the undeclared columns {', '.join(unknown_columns)}"
        )
    missing_columns = {
        field.name: lit(None).cast(field.dataType)
        for field in schema
        if field.name not in header
    }
    df = reader.csv(
        path, StructType([schema[name] for name in header]), enforceSchema=False
    )
    return df.withColumns(missing_columns).select(*schema.names)


def read_grid_csv(spark: SparkSession, path: str, day: date) -> DataFrame:
    """Read a pull-through grid from a CSV file, defaulting a missing `as_of_date` to `day`."""
    return read_csv(spark, path, SCHEMAS["pt_grids"]).withColumn(
        "as_of_date", coalesce("as_of_date", lit(day))
    )
