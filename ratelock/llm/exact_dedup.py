"""Sort-based exact deduplication.

The normalised bytes are range-partitioned evenly using sampled boundaries, Spark's external sort makes equal
texts adjacent, and each text is compared in full with the previous one. Equality never depends on a hash.
Everything runs on the JVM.

A boundary holds a text prefix and two tie-breaking hashes. This keeps boundaries small and lets texts with a
common prefix, even duplicates of one text, spread over several ranges. Duplicate groups that span a boundary
are merged afterwards, again by their full content.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    count,
    from_json,
    get,
    lag,
    lit,
    regexp_replace,
    replace,
    sha2,
    struct,
    substring,
    to_json,
    when,
    xxhash64,
)

from ratelock.llm.documents import (
    IDENTITY_COLUMNS,
    id_sort_keys,
    filter_by_identity,
    select_texts,
)
from ratelock.operators.skew import get_shuffle_partitions
from ratelock.sources.files import materialize

_BOUNDARY_PREFIX_BYTES = 96
_SAMPLES_PER_RANGE = 60
_MAX_SAMPLES = 500_000


def remove_whitespace(text: Column) -> Column:
    """Remove ASCII whitespace from the text and return its UTF-8 bytes."""
    return regexp_replace(replace(text, lit(" ")), r"[\x09-\x0D]", "").cast("binary")


def _range_partition_key() -> Column:
    return struct(
        substring("content", 1, _BOUNDARY_PREFIX_BYTES).alias("head"),
        xxhash64("content").alias("hash"),
        xxhash64(*IDENTITY_COLUMNS).alias("tie"),
    )


def _compute_range_boundaries(
    sample_df: DataFrame, max_samples: int, n_ranges: int
) -> Column:
    """Return evenly spaced partition keys from the sample as a sorted array literal."""
    sorted_df = (
        sample_df.select(_range_partition_key().alias("place"))
        .orderBy("place")
        .limit(max_samples)
    )
    keys = [key for (key,) in sorted_df.select(to_json("place")).collect()]
    boundaries = (
        [keys[len(keys) * i // n_ranges] for i in range(1, n_ranges)] if keys else []
    )
    return from_json(
        lit(f"[{','.join(boundaries)}]"),
        "array<struct<head: binary, hash: long, tie: long>>",
    )


def _assign_range_partitions(df: DataFrame, n_ranges: int) -> DataFrame:
    """Range-partition the rows. `at_edge` flags texts whose duplicates may lie across a range boundary."""
    n_samples = min(_SAMPLES_PER_RANGE * n_ranges, _MAX_SAMPLES)
    boundaries = _compute_range_boundaries(
        df.sample(min(1.0, n_samples / max(df.count(), 1)), seed=1),
        2 * n_samples,
        n_ranges,
    )

    def binary_search_step(offset: Column, step: Column) -> Column:
        return when(
            col("place") >= get(boundaries, offset + step - 1), offset + step
        ).otherwise(offset)

    steps = lit([2**power for power in reversed(range(n_ranges.bit_length()))])
    boundary_hashes = [
        get(boundaries, col("range_no") + side)["hash"] for side in (-1, 0)
    ]
    return (
        df.withColumn("place", _range_partition_key())
        .withColumn("range_no", aggregate(steps, lit(0), binary_search_step))
        .withColumn("at_edge", col("place.hash").isin(boundary_hashes))
        .drop("place")
        .repartitionById(n_ranges, "range_no")
    )


def _find_duplicate_runs(partitioned_df: DataFrame) -> DataFrame:
    """Sort each range and number its runs of equal texts. Only the first row of a boundary run keeps its content."""
    range_window = Window.partitionBy("range_no").orderBy("content", "rank")
    cumulative_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    run_window = Window.partitionBy("range_no", "run_no")
    return (
        partitioned_df.withColumn(
            "leads", ~col("content").eqNullSafe(lag("content").over(range_window))
        )
        .select(
            "rank",
            "range_no",
            "leads",
            F.sum(col("leads").cast("long")).over(cumulative_window).alias("run_no"),
            sha2("content", 256).alias("text_sha256"),
            when(col("leads") & col("at_edge"), col("content")).alias("edge_content"),
        )
        .withColumns(
            {
                "run_best": F.min("rank").over(run_window),
                "run_size": count("*").over(run_window),
            }
        )
    )


def _merge_boundary_runs(runs_df: DataFrame) -> DataFrame:
    """Return whole-group aggregates for each boundary run: about two rows per range, barring hash collisions."""
    group_window = Window.partitionBy("edge_content")
    return runs_df.where(col("edge_content").isNotNull()).select(
        "range_no",
        "run_no",
        F.min("run_best").over(group_window).alias("group_best"),
        F.sum("run_size").over(group_window).alias("group_size"),
    )


def find_exact_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    prefer_longest: bool = False,
) -> DataFrame:
    """Group texts that are identical ignoring whitespace, and choose one row to keep per group.

    The row with the smallest id is kept; with `prefer_longest`, the longest original text takes priority.
    Returns one row per input row: `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` (of the
    normalised text) and `version`.

    Null, empty and blank texts form one group. Null ids sort last. Fully identical rows are treated like
    any other duplicates, so exactly one is kept. Texts of any length are compared in full, empty input
    gives empty output, and other columns are never read.
    """
    length = F.length("text") if prefer_longest else lit(0)
    normalised_df = select_texts(docs, id_col, text_col).select(
        *IDENTITY_COLUMNS,
        struct((-length).alias("shortness"), *id_sort_keys()).alias("rank"),
        remove_whitespace(col("text")).alias("content"),
    )
    runs_df = materialize(
        _find_duplicate_runs(
            _assign_range_partitions(normalised_df, get_shuffle_partitions(docs))
        )
    )
    best_rank = coalesce("group_best", "run_best")
    return runs_df.join(
        broadcast(_merge_boundary_runs(runs_df)), ["range_no", "run_no"], "left"
    ).select(
        "rank.doc_id",
        best_rank["doc_id"].alias("keep_id"),
        coalesce("group_size", "run_size").alias("group_size"),
        (col("leads") & (col("rank") == best_rank)).alias("kept"),
        "text_sha256",
        "rank.version",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    prefer_longest: bool = False,
) -> DataFrame:
    """Return the rows that `find_exact_duplicates` keeps, with all their original columns."""
    decisions_df = find_exact_duplicates(
        docs, id_col=id_col, text_col=text_col, prefer_longest=prefer_longest
    )
    return filter_by_identity(
        docs, decisions_df.where("kept"), id_col, text_col, once=True
    )
