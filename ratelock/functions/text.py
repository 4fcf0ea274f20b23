"""Strict parsers for raw text. Unlike Spark's casts, they reject `1e5`, `2026-1-5` and `NaN`."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    inline,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    split,
    struct,
    transform,
    trim,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegralType,
    StringType,
    TimestampType,
)

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_NUMERIC_PREFIX_PATTERN = r"[+-]?(?=\.?\d)"

# Matches one field and its trailing comma. Possessive quantifiers keep matching linear in the input length.
_CSV_FIELD_PATTERN = r'((?:[^,"]++|"[^"]*+")*+),'


def _get_type_pattern(data_type: DataType) -> str:
    if isinstance(data_type, DateType):
        return _DATE_PATTERN
    if isinstance(data_type, TimestampType):
        return _DATE_PATTERN + r" \d{2}:\d{2}:\d{2}"
    if isinstance(data_type, DecimalType):
        return _NUMERIC_PREFIX_PATTERN + rf"\d*+(\.\d{{0,{data_type.scale}}}0*)?"
    if isinstance(data_type, DoubleType):
        return _NUMERIC_PREFIX_PATTERN + r"\d*+(\.\d*+)?"
    if isinstance(data_type, IntegralType):
        return r"[+-]?\d+"
    if isinstance(data_type, BooleanType):
        return "(?i:true|false)"
    raise ValueError(f"Text cannot be read as {data_type.simpleString()}")


def parse_as(text: Column, data_type: DataType) -> Column:
    """Cast text to `data_type`, returning null unless it matches the strict format and fits without rounding."""
    if isinstance(data_type, StringType):
        return text
    return when(
        text.rlike(rf"\A{_get_type_pattern(data_type)}\z"), text.try_cast(data_type)
    )


def pushdown_barrier(*columns: Column) -> Column:
    """Wrap columns in a single-row generator to block predicate pushdown.

    Spark inlines an ordinary column's expression into every filter that it pushes down, which
    re-evaluates expensive parsing many times. It cannot push those filters through a generator.
    """
    return inline(array(struct(*columns)))


def _trim_to_null(field: Column) -> Column:
    text = trim(field)
    return when(text != "", text)


def _unquote(field: Column) -> Column:
    text = trim(field)
    unquoted = replace(text.substr(lit(2), length(text) - 2), lit('""'), lit('"'))
    return when(text.startswith('"') & text.endswith('"'), unquoted).otherwise(field)


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into unquoted, trimmed fields, converting empty fields to null.

    Return null if the line has an unclosed quote, which Spark's built-in CSV parser would accept.
    """
    n_quotes = octet_length(line) - octet_length(replace(line, lit('"')))
    quoted_fields = transform(
        regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD_PATTERN), 1), _unquote
    )
    fields = when(~line.contains('"'), split(line, ",")).when(
        n_quotes % 2 == 0, quoted_fields
    )
    return transform(fields, _trim_to_null)
