"""Test data builders for the corpus operators. All text is synthetic, including the junk samples."""

from __future__ import annotations

import math
import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ratelock.sources.literals import create_literal_table

# Column names that the operators use internally or in their output.
CLASHING_COLUMNS = (
    "version",
    "row_key",
    "row_key_",
    "lane",
    "lanes",
    "content",
    "rank",
    "kept",
    "host",
    "path",
    "label",
    "quality",
    "fingerprint",
    "root",
    "row",
    "position",
    "part",
    "size",
    "hash",
    "lines",
    "id",
    "vector",
    "payload",
    "n_tokens",
)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CLASHING_COLUMNS, lit("the caller's own")))


def make_documents_df(
    spark: SparkSession, rows: list[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a DataFrame from (id, text) rows, with extra columns to expose name collisions."""
    return with_clashing_columns(
        create_literal_table(spark, rows, f"doc_id long, text string{extra_schema}")
    )


def pages(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return with_clashing_columns(
        create_literal_table(spark, rows, "page_id long, url string, html string")
    )


def make_prose(seed, n_words: int = 80) -> str:
    rng = random.Random(seed)
    syllables = ("ka", "lo", "mi", "ren", "tu", "sé", "dor", "ph", "ang", "vi")

    def make_word() -> str:
        if rng.random() < 0.35:
            return rng.choice(("the", "of", "and", "a", "in"))
        return "".join(rng.choices(syllables, k=rng.randint(2, 4))) + rng.choice(
            ["", "", "", "", ",", "."]
        )

    return " ".join(make_word() for _ in range(n_words))


def make_junk_text(seed: int) -> str:
    words = make_prose(seed).split()
    variants = (
        " | ".join(words),
        "!! ".join(words).upper(),
        "$$$ ".join(words),
        " ".join(words[:1] * 80),
    )
    return variants[seed % len(variants)]


def sorted_rows(rows) -> list[tuple]:
    """Return rows as tuples, sorted by `repr` so that nulls are supported."""
    collected = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, collected), key=repr)


def connected_components(nodes, has_edge) -> dict:
    """Map each node to its connected component by brute-force pairwise comparison."""
    components = {node: {node} for node in nodes}
    for a in components:
        for b in components:
            if b not in components[a] and has_edge(a, b):
                components.update(
                    dict.fromkeys(
                        components[a] | components[b], components[a] | components[b]
                    )
                )
    return components


def make_embeddings_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from (id, vector, label) rows."""
    df = create_literal_table(
        spark, rows, "vec_id long, embedding array<double>, topic int"
    )
    return with_clashing_columns(df).withColumn("label", col("topic"))


def quantize_vector(vector: list | None, scale: int = 256) -> list[int] | None:
    """Scale and floor each component. Return None if the vector is null or has a null or non-finite component."""
    if vector is None or not all(x is not None and math.isfinite(x) for x in vector):
        return None
    return [math.floor(scale * x) for x in vector]
