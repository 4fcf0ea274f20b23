"""Null-handling helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def null_to_false(condition: Column) -> Column:
    """Convert a condition to a non-null boolean, treating null as false."""
    return coalesce(condition, lit(False))
