"""Small DataFrames built from parameters rather than read from storage."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, lit
from pyspark.sql.types import StructType

from ratelock.functions.times import DateRange


def create_literal_table(
    spark: SparkSession, rows: Sequence[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame backed by a local relation, which has size statistics and needs no Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    values = {
        name: [row[position] for row in rows]
        for position, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(values), schema)


def date_spine(spark: SparkSession, days: DateRange) -> DataFrame:
    """Return one `as_of_date` row per calendar day in `days`."""
    return spark.range(0, len(days), 1, 1).select(
        date_add(lit(days.first), col("id").cast("int")).alias("as_of_date")
    )
