"""Build a mixed, tokenized corpus from raw documents: quality filter, exact dedup, near dedup, mix and encode.

Each stage consumes the previous stage's output, and all but the last preserve the input columns. Each result is
materialized to shared storage, so losing an executor recomputes at most part of one stage.
Each file holds a contiguous range of the mix, so source proportions are preserved regardless of file read order.

Edge cases: the first stage drops null and blank texts, which later stages would treat as empty, and the second
removes duplicate rows. Null ids, sources and languages pass through, as do extra columns of any name. The mix
includes every document. Long texts are not truncated, and empty input produces empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ratelock.llm.bpe import Tokenizer
from ratelock.llm.exact_dedup import drop_exact_duplicates
from ratelock.llm.quality import drop_low_quality
from ratelock.llm.queries import SOURCE_MIXER, document_site_columns, table
from ratelock.llm.simhash import drop_near_duplicates
from ratelock.session import build_session
from ratelock.sources.files import (
    ManagedFolder,
    list_children,
    exists,
    materialize,
    scratch_scope,
)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labels in `sf_dir` and drop the documents it rejects."""
    return drop_low_quality(
        docs, table(spark, sf_dir, "labels"), **document_site_columns()
    )


def deduplicate_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by smallest id."""
    return drop_exact_duplicates(docs, prefer_longest=True)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, keeping the smallest id in each cluster of similar SimHash fingerprints."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources, weighted by the square roots of their sizes, until all are exhausted."""
    return SOURCE_MIXER.mix(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document into `doc_id`, `n_tokens`, `token_ids` and `token_offsets`, with a round-trip decode.

    `decoded_sha256` is the digest of the decoded text.
    """
    return Tokenizer.load(spark).encode(docs, round_trip=True)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", deduplicate_exact),
    ("simhash_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _find_completed_output(spark: SparkSession, folder: str) -> str | None:
    """Return the output path of a stage attempt that has a `_SUCCESS` marker, or None if there is none."""
    output_paths = (f"{attempt}/rows" for attempt in list_children(spark, folder))
    return min(
        (path for path in output_paths if exists(spark, f"{path}/_SUCCESS")),
        default=None,
    )


def build(spark: SparkSession, sf_dir: str, output: str) -> dict[str, str]:
    """Like `run`, but write each stage's result under `output` and return the paths by stage name.

    Completed stages are skipped, so an interrupted run resumes at the first incomplete stage. Each attempt
    writes to a new folder and nothing is overwritten. Use a new `output` when the input tables change.
    """
    docs = table(spark, sf_dir, "documents")
    output_paths = {}
    for name, stage in STAGES:
        folder = f"{output.rstrip('/')}/{name}"
        if not _find_completed_output(spark, folder):
            with scratch_scope():
                stage(spark, docs, sf_dir).write.parquet(
                    f"{ManagedFolder(spark, folder, 'attempt').path}/rows"
                )
        output_paths[name] = _find_completed_output(spark, folder)
        docs = spark.read.parquet(output_paths[name])
    return output_paths


def main(argv: Sequence[str] | None = None) -> None:
    """Build a corpus and print each stage's row count and output path."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="folder for the results; that of a stopped run resumes it"
    )
    args = parser.parse_args(argv)
    spark = build_session()
    for name, path in build(spark, args.tables, args.output).items():
        print(name, spark.read.parquet(path).count(), path, sep="\t")


if __name__ == "__main__":
    main()
