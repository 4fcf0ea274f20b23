"""Track unprocessed files for incremental jobs, and find previously processed files that must be re-read.

Progress is tracked by file rather than by timestamp, so late-arriving rows are always ingested.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit

from ratelock.mart.key_filters import KeyFilters
from ratelock.mart.store import Mart
from ratelock.operators.skew import KeySet
from ratelock.session import run_concurrently
from ratelock.sources.feeds import Feeds
from ratelock.sources.files import list_files, read_files
from ratelock.sources.literals import create_literal_table

_FILES_SCHEMA = "source string not null, file_id bigint not null, path string not null"
_FILE_KEY = ["source", "file_id"]


def _plain(uri: str) -> str:
    return unquote(urlsplit(uri).path)


class FileSource(NamedTuple):
    """A Parquet folder, its DataFrame, and the key columns used to look up historical rows."""

    folder: str
    rows: DataFrame
    lookups: Sequence[str] = ()

    @classmethod
    def of_feed(
        cls, feeds: Feeds, name: str, lookups: Sequence[str] = ()
    ) -> FileSource:
        """Create a source for the named feed."""
        return cls(feeds.path(name), feeds.read(name), lookups)


class FileChangeTracker:
    """Detect changes between a job's current source files and its last committed file list.

    The lists are joined and only the difference is collected. Files are listed before the job reads, so a file that
    arrives in between is at worst ingested twice. A file not yet visible to its source DataFrame, such as one in a
    partition missing from the catalog, is deferred to a later run. `rewritten` names the sources with deleted files.
    """

    def __init__(self, mart: Mart, job: str, sources: Mapping[str, FileSource]) -> None:
        self._spark, self._sources = mart.spark, sources
        self._table = mart.working_table(f"files_taken_by_{job}", _FILES_SCHEMA)
        self._filters = {
            name: KeyFilters(mart, f"{job}_{name}", s.folder, s.lookups)
            for name, s in sources.items()
        }
        listings = [
            list_files(mart.spark, s.folder).withColumn("source", lit(name))
            for name, s in sources.items()
        ]
        self._present = diff_df = reduce(DataFrame.union, listings)
        self.is_first = self._table.is_new()
        if not self.is_first:
            seen_df = self._table.read().withColumnRenamed("path", "seen_path")
            diff_df = self._present.join(seen_df, _FILE_KEY, "full").where(
                isnull("path") | isnull("seen_path")
            )
        changed_files = diff_df.select(*_FILE_KEY, "path").collect()
        sources_with_new_files = {file.source for file in changed_files if file.path}
        readable_paths = {
            _plain(path)
            for name in sources_with_new_files
            for path in sources[name].rows.inputFiles()
        }
        self._new = [
            file
            for file in changed_files
            if file.path and _plain(file.path) in readable_paths
        ]
        self.rewritten = {file.source for file in changed_files if not file.path}

    @classmethod
    def of_feeds(
        cls, feeds: Feeds, mart: Mart, job: str, *names: str, **lookups: Sequence[str]
    ) -> FileChangeTracker:
        """Create a tracker for feeds that must all exist. Keyword arguments map feeds to key columns for `select`."""
        feeds.require(*names, *lookups)
        return cls(
            mart,
            job,
            {
                name: FileSource.of_feed(feeds, name, lookups.get(name, ()))
                for name in (*names, *lookups)
            },
        )

    def __bool__(self) -> bool:
        return bool(self._new or self.rewritten)

    @property
    def need_full_load(self) -> bool:
        """Whether a full load is required: nothing has been loaded yet, or a loaded file was replaced or deleted."""
        return self.is_first or bool(self.rewritten)

    def paths(self, name: str) -> list[str]:
        """Return the paths of a source's new files."""
        return sorted(file.path for file in self._new if file.source == name)

    def rows(self, name: str, paths: Sequence[str] | None = None) -> DataFrame:
        """Read a source's new files, or `paths` if given."""
        source = self._sources[name]
        return read_files(
            source.rows, source.folder, self.paths(name) if paths is None else paths
        )

    def paths_with(
        self, name: str, condition: Column, candidate_paths: Sequence[str] | None = None
    ) -> list[str]:
        """Return the source's files with a row matching `condition`, searching only `candidate_paths` if given."""
        source = self._sources[name]
        paths = (
            source.rows.inputFiles()
            if candidate_paths is None
            else sorted(set(candidate_paths))
        )
        if not paths:
            return []
        df = read_files(source.rows, source.folder, paths, col("_metadata.file_path"))
        return sorted(
            row.file_path
            for row in df.where(condition).select("file_path").distinct().collect()
        )

    def select(self, name: str, keys: KeySet) -> DataFrame:
        """Return a source's old and new rows matching `keys`, skipping files that cannot contain them."""
        return keys.select(
            self._filters[name].narrow(self._sources[name].rows, keys.keys, keys.column)
        )

    def commit(self) -> None:
        """Mark the listed files as processed. Call this last, so they are reprocessed if the job is interrupted."""
        if not self:
            return
        filter_inputs = [
            (self._filters[name], source.rows)
            for name, source in self._sources.items()
            if source.lookups
        ]
        run_concurrently(
            self._spark, [partial(filters.update, df) for filters, df in filter_inputs]
        )
        new_files_df = create_literal_table(
            self._spark, self._new, _FILES_SCHEMA
        ).coalesce(1)
        if self.rewritten:
            self._table.replace(
                self._table.read()
                .join(self._present, _FILE_KEY, "left_semi")
                .unionByName(new_files_df)
            )
        else:
            self._table.append(new_files_df)
            self._table.gather_small_files()
