"""Incremental line deduplication using LSM-style sorted runs of line hashes.

A run is an immutable table of 128-bit line hashes and their document counts, bucketed and sorted by hash.
Each new batch counts its lines, applies a sort-merge anti join against the existing runs to exclude known
boilerplate, and writes the rest as a level 0 run. When a level is full, its runs are compacted into a single
run at the next level. All runs share the same bucketing, so neither joins nor compaction shuffle them, and
each hash is rewritten only once per level.
"""

from __future__ import annotations

import re
from collections import Counter
from contextlib import closing
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    split,
    transform,
    xxhash64,
)
from xxhash import xxh3_128_digest

from ratelock.llm.batches import (
    to_byte_strings,
    map_texts,
    to_list_array,
    sizes_to_offsets,
)
from ratelock.llm.documents import IDENTITY_COLUMNS, WHITE_SPACE, row_key, select_texts
from ratelock.llm.groups import Groups
from ratelock.operators.skew import get_shuffle_partitions
from ratelock.sources import files
from ratelock.sources.literals import create_literal_table

_LINE_HASHES_SCHEMA = "doc_id long, version long, hashes array<binary>"
_RUN_SCHEMA = "hash binary, n_docs long"
_RUN_NAME_PATTERN = re.compile(
    r"/level(\d+)-batches(\d+)to(\d+)-buckets(\d+)-min(\d+)-(?P<id>\w+)$"
)
_BY_HASH = Groups(["hash"], within=IDENTITY_COLUMNS)


def _hash_lines(batch: pa.RecordBatch) -> dict:
    whitespace = WHITE_SPACE.encode()
    keys = [
        [line.strip(whitespace) for line in text.lower().split(b"\n")]
        for text in to_byte_strings(batch["text"])
    ]
    hashes = pa.array(
        [
            xxh3_128_digest(key) if key else None
            for doc_keys in keys
            for key in doc_keys
        ],
        pa.binary(),
    )
    return {
        "hashes": to_list_array(
            hashes, sizes_to_offsets([len(doc_keys) for doc_keys in keys])
        )
    }


def _compute_line_hashes(texts: DataFrame) -> DataFrame:
    """Hash each row's lines after trimming whitespace and lowercasing ASCII letters. Blank lines hash to null."""
    return map_texts(texts, _hash_lines, _LINE_HASHES_SCHEMA)


class Run(NamedTuple):
    """Metadata for a stored run covering batches `first` through `last`."""

    level: int
    first: int
    last: int
    n_buckets: int
    min_docs: int
    table: str
    path: str


class LineCountStore:
    """Line counts stored as sorted runs in one folder. Supports only one writer at a time.

    A line is boilerplate once it appears in `min_docs` rows. Counting stops at that threshold, so a folder can be
    reopened with a lower `min_docs` but not a higher one. A level is compacted once it has `fanout` runs. `n_buckets`
    applies only to a new folder and defaults to the session's shuffle partitions. A run becomes visible once its write
    completes, and a compacted run supersedes its inputs, so an interrupted job is safe to rerun.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        *,
        min_docs: int = 10,
        fanout: int = 4,
        n_buckets: int | None = None,
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._min_docs = min_docs
        self._fanout = max(fanout, 2)
        self._made: dict[str, files.ManagedFolder] = {}
        stored_runs = self.runs()
        if (
            stored_min_docs := min(
                (run.min_docs for run in stored_runs), default=min_docs
            )
        ) < min_docs:
            raise ValueError(
                f"The runs in {folder} stopped counting at {stored_min_docs} documents, below {min_docs}"
            )
        self._n_buckets = (
            stored_runs[0].n_buckets
            if stored_runs
            else n_buckets or get_shuffle_partitions(spark.range(0))
        )

    def runs(self) -> list[Run]:
        """Return the committed runs that have not been superseded by compaction, oldest first."""
        committed_runs = [
            Run(*map(int, match.groups()[:-1]), f"line_run_{match['id']}", path)
            for path in files.list_children(self._spark, self._folder)
            if (match := _RUN_NAME_PATTERN.search(path))
            and files.exists(self._spark, f"{path}/_SUCCESS")
        ]
        active_runs: list[Run] = []
        for run in sorted(committed_runs, key=lambda run: (run.first, -run.level)):
            if not active_runs or run.first > active_runs[-1].last:
                active_runs.append(run)
        return active_runs

    def add(
        self,
        docs: DataFrame,
        batch_no: int,
        *,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> None:
        """Add a batch's line counts. Batch numbers must increase; batches already processed are skipped.

        The signature is compatible with Structured Streaming's `foreachBatch`.
        """
        self._add(_compute_line_hashes(select_texts(docs, id_col, text_col)), batch_no)

    def clean(
        self, docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Drop boilerplate lines based on the batches added so far. See `drop_repeated_lines` for the output schema."""
        texts = select_texts(docs, id_col, text_col)
        return self._clean(texts, files.materialize(_compute_line_hashes(texts)))

    def _read(self, run: Run) -> DataFrame:
        # Register the table, since Spark only reads bucketing metadata from the catalog.
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {run.table} ({_RUN_SCHEMA}) USING parquet "
            f"CLUSTERED BY (hash) SORTED BY (hash) INTO {run.n_buckets} BUCKETS LOCATION :path",
            {"path": run.path},
        )
        return self._spark.table(run.table)

    def _merged(self, runs: list[Run]) -> DataFrame:
        # The filter drops no rows. Without it, Spark 4.1 uses a columnar union of the scans, which loses bucketing.
        run_dfs = [self._read(run).where(col("n_docs") > 0) for run in runs] or [
            create_literal_table(self._spark, [], _RUN_SCHEMA)
        ]
        return (
            reduce(DataFrame.union, run_dfs)
            .groupBy("hash")
            .agg(F.sum("n_docs").alias("n_docs"))
        )

    def _is_boilerplate(self) -> Column:
        return col("n_docs") >= self._min_docs

    def _write(
        self, counts: DataFrame, level: int, first_batch: int, last_batch: int
    ) -> None:
        name = f"level{level}-batches{first_batch}to{last_batch}-buckets{self._n_buckets}-min{self._min_docs}"
        folder = files.ManagedFolder(self._spark, self._folder, name)
        table = f"line_run_{_RUN_NAME_PATTERN.search(folder.path)['id']}"
        counts.write.bucketBy(self._n_buckets, "hash").sortBy("hash").saveAsTable(
            table, "parquet", path=folder.path
        )
        self._made[table] = folder

    def _add(self, line_hashes: DataFrame, batch_no: int) -> None:
        runs = self.runs()
        if not runs or batch_no > runs[-1].last:
            lines = line_hashes.select(
                explode(array_distinct("hashes")).alias("hash")
            ).dropna()
            counts = (
                lines.groupBy("hash")
                .agg(F.count("*").alias("n_docs"))
                .repartition(self._n_buckets, "hash")
            )
            for run in runs:
                counts = counts.join(
                    self._read(run).where(self._is_boilerplate()).hint("merge"),
                    "hash",
                    "left_anti",
                )
            self._write(counts, 0, batch_no, batch_no)
        self._compact()

    def _compact(self) -> None:
        """Merge each full level into the next. Superseded runs are deleted only if this instance wrote them."""
        while True:
            runs = self.runs()
            level, count = Counter(run.level for run in runs).most_common(1)[0]
            if count < self._fanout:
                return
            level_runs = [run for run in runs if run.level == level]
            self._write(
                self._merged(level_runs),
                level + 1,
                level_runs[0].first,
                level_runs[-1].last,
            )
            for run in level_runs:
                if run.table in self._made:
                    self._spark.sql(f"DROP TABLE {run.table}")
                    self._made.pop(run.table).remove()

    def _clean(self, texts: DataFrame, line_hashes: DataFrame) -> DataFrame:
        lines = line_hashes.select(
            *IDENTITY_COLUMNS, posexplode("hashes").alias("line_no", "hash")
        ).dropna(subset="hash")
        boilerplate = self._merged(self.runs()).where(self._is_boilerplate())
        matched_hashes = _BY_HASH.summarize(lines).join(
            boilerplate.hint("merge"), "hash", "left_semi"
        )
        dropped_lines = (
            _BY_HASH.attach(lines, matched_hashes)
            .groupBy(row_key())
            .agg(collect_set("line_no").alias("dropped"))
        )
        retained_indices = array_except(sequence(lit(0), size("lines") - 1), "dropped")
        return (
            texts.select(row_key(), "text")
            .join(dropped_lines, "row_key", "left")
            .withColumns(
                {"lines": split("text", "\n"), "dropped": coalesce("dropped", array())}
            )
            .select(
                "row_key.doc_id",
                size("lines").cast("long").alias("n_lines"),
                size("dropped").cast("long").alias("n_dropped"),
                array_join(
                    transform(retained_indices, lambda line_no: get("lines", line_no)),
                    "\n",
                ).alias("text"),
            )
        )

    def load_and_clean(
        self,
        docs: DataFrame,
        n_batches: int,
        *,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> DataFrame:
        """Ingest a corpus as batches 0 to `n_batches - 1`, then clean it. Lines are hashed only once."""
        texts = select_texts(docs, id_col, text_col)
        path = f"{files.create_scratch_folder(self._spark)}/lines"
        batch = pmod(xxhash64(*IDENTITY_COLUMNS), lit(n_batches))
        _compute_line_hashes(texts).withColumn("batch_no", batch).write.partitionBy(
            "batch_no"
        ).parquet(path)
        line_hashes = self._spark.read.schema(
            f"{_LINE_HASHES_SCHEMA}, batch_no long"
        ).parquet(path)
        for batch_no in range(n_batches):
            self._add(line_hashes.where(col("batch_no") == batch_no), batch_no)
        return self._clean(texts, line_hashes)

    def close(self) -> None:
        """Drop the run tables from the catalog. Their files are kept, and results from `clean` remain valid."""
        for run in self.runs():
            self._spark.sql(f"DROP TABLE IF EXISTS {run.table}")


def drop_repeated_lines(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_docs: int = 10,
    n_batches: int = 4,
    fanout: int = 3,
) -> DataFrame:
    """Drop all lines that appear in at least `min_docs` documents, storing runs in the shared scratch folder.

    Lines are split on line feeds and compared after trimming whitespace and lowercasing ASCII letters. Blank lines
    are preserved. Returns one row per input row with `doc_id`, `n_lines`, `n_dropped` and the remaining `text`.
    `n_batches` and `fanout` do not affect the result.

    Null or empty text is treated as one empty line. A line is counted once per row, and every row is a document,
    including duplicates and rows with a null id. Long texts are not truncated, empty input produces empty output,
    and other columns are never read.
    """
    spark = docs.sparkSession
    with closing(
        LineCountStore(
            spark, files.create_scratch_folder(spark), min_docs=min_docs, fanout=fanout
        )
    ) as store:
        return store.load_and_clean(docs, n_batches, id_col=id_col, text_col=text_col)
