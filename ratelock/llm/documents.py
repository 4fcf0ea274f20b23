"""Document helpers shared by all operators: whitespace, row identity and sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, pmod, struct, xxhash64

WHITE_SPACE = " \t\n\x0b\x0c\r"

# Rows are identified by id and `version`, a hash of the text, so ids may be duplicated or null.
IDENTITY_COLUMNS = ("doc_id", "version")
_ROW_KEY_TYPE = "struct<doc_id: bigint, version: bigint>"

_RANDOM_RESOLUTION = 2**52


def text_or_empty(column: str) -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(column), lit(""))


def _identity_columns(id_col: str, text_col: str) -> list[Column]:
    return [
        col(id_col).cast("long").alias("doc_id"),
        xxhash64(text_or_empty(text_col)).alias("version"),
    ]


def select_texts(
    docs: DataFrame, id_col: str, text_col: str, *extra_cols: Column
) -> DataFrame:
    """Select `doc_id`, `version`, a non-null `text` and any extra columns."""
    return docs.select(
        *_identity_columns(id_col, text_col),
        text_or_empty(text_col).alias("text"),
        *extra_cols,
    )


def row_key() -> Column:
    """Return the identity columns as a struct join key. Unlike a bare id, it is null-safe and avoids null-key skew."""
    return struct(*IDENTITY_COLUMNS).alias("row_key")


def id_sort_keys() -> list[Column]:
    """Return sort keys that order ids ascending with nulls last, even inside a struct."""
    return [col("doc_id").isNull().alias("no_id"), col("doc_id"), col("version")]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def filter_by_identity(
    docs: DataFrame, keys_df: DataFrame, id_col: str, text_col: str, *, once: bool
) -> DataFrame:
    """Return the rows of `docs` whose identity is in `keys_df`, unchanged. If `once`, deduplicate by identity."""
    join_key = unique_column_name(docs, "row_key")
    # Cast both sides to the same type up front. A cast in the join would shuffle the texts a second time.
    keyed_df = docs.withColumn(
        join_key, struct(*_identity_columns(id_col, text_col)).cast(_ROW_KEY_TYPE)
    )
    if once:
        keyed_df = keyed_df.dropDuplicates([join_key])
    return keyed_df.join(
        keys_df.select(row_key().cast(_ROW_KEY_TYPE).alias(join_key)),
        join_key,
        "left_semi",
    ).drop(join_key)


def deterministic_uniform(seed: int | str, *key_cols: str) -> Column:
    """Return a pseudo-random value in [0, 1) that is stable for a given key across runs and retries."""
    return (
        pmod(xxhash64(lit(seed), *key_cols), lit(_RANDOM_RESOLUTION))
        / _RANDOM_RESOLUTION
    )


def bounded_sample(df: DataFrame, max_rows: int, *key_cols: str) -> DataFrame:
    """Sample at most `max_rows` rows in pseudo-random order, based on a hash of `key_cols`."""
    random_value = deterministic_uniform("sample", *key_cols)
    return (
        df.where(random_value < 1.2 * max_rows / max(df.count(), 1))
        .orderBy(random_value)
        .limit(max_rows)
    )
