"""Parse landed CSV lines into typed records, with a reject reason for each invalid line."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    every,
    format_string,
    get,
    max_by,
    size,
    struct,
    trim,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from ratelock.functions.text import split_csv_line, parse_as, pushdown_barrier
from ratelock.sources.feeds import MissingInputError
from ratelock.sources.landing import LINE_ORDER, to_records, deduplicate_lines

# Candidate types for schema inference, narrowest first. Columns that match none fall back to string.
_INFERRED_TYPES = (
    LongType(),
    DecimalType(38, 12),
    DateType(),
    TimestampType(),
    BooleanType(),
)


def _split_records(lines: DataFrame) -> DataFrame:
    line = col("line_text")
    records = lines.where((col("line_no") > 1) & (trim(line) != ""))
    return deduplicate_lines(records).select(
        "*", pushdown_barrier(split_csv_line(line).alias("fields"))
    )


def _get_field(position: int) -> Column:
    return get("fields", position)


def infer_schema(lines: DataFrame) -> StructType:
    """Infer a schema using the latest header's names and the narrowest type that fits all of each column's values."""
    names = (
        lines.where(col("line_no") == 1)
        .agg(max_by("line_text", struct(*LINE_ORDER)).alias("header"))
        .select(split_csv_line(col("header")))
        .first()[0]
    )
    if not names:
        raise MissingInputError("No header line to infer a schema from")
    type_checks = [
        array(
            *[
                every(text.isNull() | parse_as(text, dtype).isNotNull())
                for dtype in _INFERRED_TYPES
            ]
        )
        for text in map(_get_field, range(len(names)))
    ]
    results = (
        _split_records(lines)
        .where(size("fields") == len(names))
        .agg(*type_checks)
        .first()
    )
    dtypes = [
        next((dtype for dtype, ok in zip(_INFERRED_TYPES, matches) if ok), StringType())
        for matches in results
    ]
    return StructType([StructField(name, dtype) for name, dtype in zip(names, dtypes)])


def parse_csv_lines(
    lines: DataFrame, schema_ddl: str | None, required_columns: Sequence[str] = ()
) -> DataFrame:
    """Parse each data line into a row with source metadata, typed fields and a `reject_reason`.

    Headers and blank lines are skipped. `reject_reason` is null for valid lines; rejected lines keep
    their `line_text`. The schema is inferred only if `schema_ddl` is not provided.
    """
    schema = StructType.fromDDL(schema_ddl) if schema_ddl else infer_schema(lines)
    values = [
        parse_as(_get_field(position), field.dataType).alias(field.name)
        for position, field in enumerate(schema)
    ]
    n_fields = array_size("fields")
    reject_reason = coalesce(
        when(n_fields.isNull(), "unclosed quote"),
        when(
            n_fields != len(schema),
            format_string(f"%d fields, not {len(schema)}", n_fields),
        ),
        *[
            when(
                col(field.name).isNull() & _get_field(position).isNotNull(),
                f"invalid {field.name}",
            )
            for position, field in enumerate(schema)
            if field.dataType != StringType()
        ],
        *[when(col(name).isNull(), f"no {name}") for name in required_columns],
    )
    return to_records(
        _split_records(lines).select("*", pushdown_barrier(*values)),
        reject_reason,
        *schema.names,
    )
