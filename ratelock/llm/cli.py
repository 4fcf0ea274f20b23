"""Run a corpus operator on a Parquet table and write the result to a new table."""

from __future__ import annotations

import argparse
import json
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from ratelock.llm.bpe import Tokenizer
from ratelock.llm.clustering import cluster_vectors, load_centroids
from ratelock.llm.exact_dedup import drop_exact_duplicates
from ratelock.llm.hard_negatives import NegativeMiner
from ratelock.llm.html_extraction import extract_main_text
from ratelock.llm.line_dedup import drop_repeated_lines
from ratelock.llm.mixing import Mixer
from ratelock.llm.neighbours import VectorIndex
from ratelock.llm.quality import (
    DocumentModel,
    drop_low_quality,
    fit_document_model,
    extract_url_levels,
)
from ratelock.llm.queries import repartition_if_small, document_site_columns
from ratelock.llm.simhash import drop_near_duplicates
from ratelock.llm.substring_dedup import remove_repeated_spans
from ratelock.llm.url_filter import ALLOW, BLOCK, UrlFilter
from ratelock.llm.warc import WarcArchive
from ratelock.session import build_session
from ratelock.sources.files import exists

_OPTIONS = {
    "--id-col": {"default": "doc_id", "help": "the column of integer ids"},
    "--labels": {
        "required": True,
        "help": "Parquet table of ids and their quality, 1 for good and 0 for bad",
    },
    "--model": {"required": True, "help": "the JSON file that fit-quality wrote"},
    "--crawl": {"help": "the folder of WARC files, for an index that index-crawl made"},
    "--url-col": {
        "help": "take host and path from this column, not from source and lang"
    },
    "--threshold": {
        "type": float,
        "default": 0.5,
        "help": "lowest chance of being good that is kept",
    },
    "--prefer-longest": {
        "action": "store_true",
        "help": "keep the longest copy, not the one with the smallest id",
    },
    "--max-distance": {
        "type": int,
        "default": 2,
        "help": "most bits in which linked fingerprints differ",
    },
    "--min-words": {
        "type": int,
        "default": 13,
        "help": "shortest span that is removed",
    },
    "--min-docs": {
        "type": int,
        "default": 10,
        "help": "documents that must have a line for it to go",
    },
    "--weights": {
        "type": json.loads,
        "help": "JSON object of weights by source; by default as even as can be",
    },
    "--epochs": {"type": int, "default": 1, "help": "most passes over one source"},
    "--budget": {
        "type": float,
        "help": "end the mix at this multiple of the corpus; by default every row is placed",
    },
    "--max-phases": {
        "type": int,
        "help": "end the mix when sources have run out this often; 1 holds the weights",
    },
    "--ranks": {
        "help": "the vocabulary's rank file; by default the one in TOKENIZER_DIR"
    },
    "--queries": {
        "required": True,
        "help": "Parquet table of the vectors to search for",
    },
    "--k": {"type": int, "default": 20, "help": "neighbours per query"},
    "--clusters": {"type": int, "required": True, "help": "number of centroids"},
    "--dims": {
        "type": int,
        "required": True,
        "help": "components of a vector; others are left out",
    },
    "--iterations": {
        "type": int,
        "default": 5,
        "help": "times that the centroids move",
    },
    "--start": {
        "help": "an earlier output whose centroids to start from; with no iterations they only assign"
    },
    "--anchors": {
        "default": "true",
        "help": "SQL condition on the rows to mine for; by default all",
    },
    "--positives": {"type": int, "default": 5, "help": "positives per anchor"},
    "--negatives": {"type": int, "default": 10, "help": "negatives per positive"},
    "--band": {
        "type": float,
        "nargs": 2,
        "default": (0.3, 0.9),
        "help": "a negative's share of its positive's score",
    },
    "--block": {
        "required": True,
        "help": "text file or folder with a blocked host or host/path per line",
    },
    "--allow": {"help": "the same for exceptions; the longest entry that fits decides"},
    "--normal-paths": {
        "action": "store_true",
        "help": "resolve escapes and dot segments before matching a path",
    },
    "--default": {
        "choices": (ALLOW, BLOCK),
        "default": ALLOW,
        "help": "the verdict where no entry fits",
    },
}

_COMMANDS: dict[str, tuple[Callable[[Arguments], None], tuple[str, ...]]] = {}


class Arguments(argparse.Namespace):
    """Parsed CLI arguments, with helpers to read the input table and write the output."""

    @cached_property
    def spark(self) -> SparkSession:
        return build_session()

    @property
    def rows(self) -> DataFrame:
        return repartition_if_small(self.spark.read.parquet(self.input))

    @property
    def sites(self) -> dict[str, Column]:
        return (
            extract_url_levels(self.url_col)
            if self.url_col
            else document_site_columns()
        )

    def save(self, df: DataFrame) -> None:
        df.write.parquet(self.output)


def _command(name: str, *options: str) -> Callable:
    def register(handler: Callable[[Arguments], None]) -> Callable:
        _COMMANDS[name] = (handler, options)
        return handler

    return register


@_command("archive")
def _archive(args: Arguments) -> None:
    """Write pages as indexed WARC files."""
    WarcArchive(args.spark, args.output).write(args.rows)


@_command("index-crawl")
def _index_crawl(args: Arguments) -> None:
    """Index a crawler's WARC files in place and print record counts by type."""
    index = WarcArchive(args.spark, args.output, crawl=args.input).build_index().index()
    index.groupBy("record_type").count().orderBy("record_type").show()


@_command("unarchive", "--crawl")
def _unarchive(args: Arguments) -> None:
    """Read pages from an indexed WARC archive."""
    pages = WarcArchive(args.spark, args.input, args.crawl).pages()
    args.save(
        pages.select("page_id", "url", col("payload").cast("string").alias("html"))
    )


@_command("filter-urls", "--block", "--allow", "--default", "--normal-paths")
def _filter_urls(args: Arguments) -> None:
    """Filter pages using a URL blocklist and an optional allowlist."""
    options = {"default": args.default, "normal_paths": args.normal_paths}
    args.save(
        UrlFilter.from_files(
            args.spark, block=args.block, allow=args.allow, **options
        ).drop_blocked(args.rows)
    )


@_command("extract-text")
def _extract_text(args: Arguments) -> None:
    """Extract the main text from HTML pages."""
    args.save(extract_main_text(args.rows))


@_command("filter-quality", "--id-col", "--labels", "--url-col", "--threshold")
def _filter_quality(args: Arguments) -> None:
    """Train a quality classifier on the labels and drop low-quality documents."""
    labels = args.spark.read.parquet(args.labels)
    args.save(
        drop_low_quality(
            args.rows,
            labels,
            id_col=args.id_col,
            threshold=args.threshold,
            **args.sites,
        )
    )


@_command("fit-quality", "--id-col", "--labels")
def _fit_quality(args: Arguments) -> None:
    """Train a quality classifier on the labels and save it as a JSON file."""
    labels = args.spark.read.parquet(args.labels)
    fit_document_model(args.rows, labels, id_col=args.id_col).save(
        args.spark, args.output
    )


@_command("apply-quality", "--id-col", "--model", "--url-col", "--threshold")
def _apply_quality(args: Arguments) -> None:
    """Drop low-quality documents using a saved classifier."""
    model = DocumentModel.load(args.spark, args.model)
    args.save(
        drop_low_quality(
            args.rows,
            model=model,
            id_col=args.id_col,
            threshold=args.threshold,
            **args.sites,
        )
    )


@_command("drop-copies", "--id-col", "--prefer-longest")
def _dedup_exact(args: Arguments) -> None:
    """Remove exact duplicate documents, ignoring whitespace differences."""
    args.save(
        drop_exact_duplicates(
            args.rows, id_col=args.id_col, prefer_longest=args.prefer_longest
        )
    )


@_command("drop-near-copies", "--id-col", "--max-distance")
def _dedup_near(args: Arguments) -> None:
    """Remove near-duplicate documents, keeping one per cluster of similar SimHash fingerprints."""
    args.save(
        drop_near_duplicates(
            args.rows, id_col=args.id_col, max_distance=args.max_distance
        )
    )


@_command("drop-spans", "--id-col", "--min-words")
def _dedup_spans(args: Arguments) -> None:
    """Remove word spans that already appear in an earlier document."""
    args.save(
        remove_repeated_spans(args.rows, id_col=args.id_col, min_words=args.min_words)
    )


@_command("drop-lines", "--id-col", "--min-docs")
def _dedup_lines(args: Arguments) -> None:
    """Remove lines that are repeated across many documents."""
    args.save(
        drop_repeated_lines(args.rows, id_col=args.id_col, min_docs=args.min_docs)
    )


@_command("mix", "--id-col", "--weights", "--epochs", "--budget", "--max-phases")
def _mix(args: Arguments) -> None:
    """Interleave sources according to their target weights."""
    mixer = Mixer(
        args.weights,
        args.budget,
        args.epochs,
        id_col=args.id_col,
        max_phases=args.max_phases,
    )
    args.save(mixer.mix(args.rows))


@_command("encode", "--id-col", "--ranks")
def _encode(args: Arguments) -> None:
    """Encode texts as token ids and offsets."""
    args.save(
        Tokenizer.load(args.spark, args.ranks).encode(args.rows, id_col=args.id_col)
    )


@_command("index-vectors")
def _index_vectors(args: Arguments) -> None:
    """Build and save a vector index for later searches."""
    VectorIndex.build(args.rows).save(args.output)


@_command("search", "--queries", "--k")
def _search(args: Arguments) -> None:
    """Find each query's k nearest neighbours in a table or a saved index."""
    is_index = exists(args.spark, f"{args.input}/chunks")
    index = (
        VectorIndex.load(args.spark, args.input)
        if is_index
        else VectorIndex.build(args.rows)
    )
    args.save(index.search(args.spark.read.parquet(args.queries), k=args.k))


@_command("cluster", "--clusters", "--dims", "--iterations", "--start")
def _cluster(args: Arguments) -> None:
    """Cluster vectors and write the members and clusters tables."""
    initial_centroids = load_centroids(args.spark, args.start) if args.start else None
    params = {
        "n_clusters": args.clusters,
        "n_dims": args.dims,
        "iterations": args.iterations,
    }
    cluster_vectors(args.rows, start=initial_centroids, **params).save(args.output)


@_command("mine-negatives", "--anchors", "--positives", "--negatives", "--band")
def _mine_negatives(args: Arguments) -> None:
    """Mine (anchor, positive, hard negative) triplets from labelled vectors."""
    args.save(
        NegativeMiner(args.positives, args.negatives, tuple(args.band)).mine(
            args.rows, expr(args.anchors)
        )
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected subcommand, failing fast if the output path already exists."""
    parser = argparse.ArgumentParser(prog="ratelock.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument("input")
        subparser.add_argument("output", help="a path that does not exist yet")
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv, Arguments())
    if exists(args.spark, args.output):
        parser.error(f"{args.output} exists already")
    args.run(args)
