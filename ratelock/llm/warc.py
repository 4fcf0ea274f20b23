"""WARC 1.1 archives with indexed random access.

Each record is a separate gzip member. While writing the archives, tasks emit each record's file, offset,
length, URL and digest, and Spark commits those rows as a Parquet index. Readers filter the index first, sort
the remaining entries by file and offset, and coalesce nearby records into one byte-range read. Existing
crawler output is indexed the same way in a single scan and then read in place.

Each task attempt writes uniquely named files, and the index is the source of truth for which files are valid.
At worst, a lost executor leaves an orphaned file. Executors access the files through Arrow filesystems, which
support mounted directories, HDFS and the common object stores.
"""

from __future__ import annotations

import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from contextlib import ExitStack
from datetime import UTC, datetime
from functools import partial
from itertools import groupby, islice
from urllib.parse import quote, urlsplit

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    lit,
    make_valid_utf8,
    octet_length,
    sha2,
    struct,
    substr,
    when,
)
from xxhash import xxh64_intdigest

from ratelock.llm.batches import Batches, map_partitions
from ratelock.llm.documents import text_or_empty
from ratelock.llm.groups import Groups
from ratelock.llm.warc_format import GZIP, Record, parse_record, scan_records
from ratelock.operators.skew import spread
from ratelock.sources import files

_INDEX_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
    "file string, offset long, length long"
)
_RECORDS_SCHEMA = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload binary"
_PASSTHROUGH_COLUMNS = ("page_id", "url", "record_type", "refers_to", "payload_digest")

# Defined by the WARC 1.1 standard.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_ENTRIES_PER_BATCH = 4096
_MAX_GAP_BYTES = 2**16
_READ_SPAN_BYTES = 2**21
_BY_DIGEST = Groups(["payload_digest"], within=["page_id", "url"])


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    if urlsplit(folder).scheme == "file":
        return fs.LocalFileSystem(), "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder)


def _columns(rows: list[dict]) -> dict:
    return {name: [row[name] for row in rows] for name in rows[0]}


def _target_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe="!#$%&'()*+,/:;=?@[]")


def _record_id(page_id: int | None, url: str | None, digest: str, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{_target_uri(url)} {page_id} {digest} {date}').urn}>"


def _serialize_record(page: dict, date: str) -> bytes:
    digest = page["payload_digest"]
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    block %= page["payload_bytes"]
    fields = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": _record_id(page["page_id"], page["url"], digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page["page_id"],
    }
    if page["record_type"] == "response":
        block += page["payload"]
    else:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                page["refers_to"], page["refers_to_url"], digest, date
            ),
            "WARC-Refers-To-Target-URI": _target_uri(page["refers_to_url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": page["refers_to"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)


def _parse_page_ids(record: Record) -> dict:
    """Parse page ids from the non-standard header fields written by `_serialize_record`."""
    field_names = {"page_id": "page-id", "refers_to": "refers-to-page-id"}
    return {
        column: int(record.fields[name])
        for column, name in field_names.items()
        if name in record.fields
    }


def _write(batches: Batches, folder: str, date: str, file_bytes: int) -> Iterator[dict]:
    file_system, path = _resolve_filesystem(folder)
    offset = file_bytes
    with ExitStack() as stack:
        for batch in batches:
            pages = batch.to_pylist()
            for page in pages:
                if offset >= file_bytes:
                    stack.close()
                    filename, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                    stream = stack.enter_context(
                        file_system.open_output_stream(
                            f"{path}/{filename}", compression=None, buffer_size=2**20
                        )
                    )
                member = zlib.compress(_serialize_record(page, date), wbits=GZIP)
                stream.write(member)
                page |= {"file": filename, "offset": offset, "length": len(member)}
                offset += len(member)
            yield _columns(pages)


def coalesce_reads(
    entries: list[dict],
    max_gap: int = _MAX_GAP_BYTES,
    max_bytes: int = _READ_SPAN_BYTES,
) -> list[list[dict]]:
    """Group one file's index entries into byte-range reads. The entries must be sorted by offset."""
    reads: list[list[dict]] = []
    start = end = 0
    for entry in entries:
        if (
            not reads
            or entry["offset"] - end > max_gap
            or entry["offset"] - start >= max_bytes
        ):
            reads.append([])
            start = entry["offset"]
        reads[-1].append(entry)
        end = entry["offset"] + entry["length"]
    return reads


def _parse_member(member: memoryview, entry: dict) -> dict:
    record = parse_record(member)
    record_type = record.fields["warc-type"]
    payload = None if record_type == "revisit" else record.payload()
    digest_matches = (
        payload is None
        or hashlib.sha256(payload).hexdigest() == entry["payload_digest"]
    )
    if record_type != entry["record_type"] or not digest_matches:
        raise ValueError(
            f"The record at {entry['offset']} of {entry['file']} does not match the index"
        )
    return entry | _parse_page_ids(record) | {"payload": payload}


def _read(batches: Batches, folder: str) -> Iterator[dict]:
    file_system, path = _resolve_filesystem(folder)
    for batch in batches:
        for filename, entries in groupby(
            batch.to_pylist(), lambda entry: entry["file"]
        ):
            with file_system.open_input_file(f"{path}/{filename}") as archive:
                for read_group in coalesce_reads(list(entries)):
                    start, last = read_group[0]["offset"], read_group[-1]
                    data = memoryview(
                        archive.read_at(last["offset"] + last["length"] - start, start)
                    )
                    members = (
                        data[entry["offset"] - start :][: entry["length"]]
                        for entry in read_group
                    )
                    yield _columns(list(map(_parse_member, members, read_group)))


def _build_index_entry(
    filename: str, offset: int, length: int, record: Record | None
) -> dict:
    fields = record.fields if record else {"warc-type": "damaged"}
    payload = record.payload() if record and fields["warc-type"] != "revisit" else None
    entry = {
        "page_id": xxh64_intdigest(
            fields.get("warc-record-id", f"{filename} {offset}").encode()
        )
        >> 1,
        "url": fields.get("warc-target-uri", "").strip("<>") or None,
        "record_type": fields["warc-type"],
        "refers_to": None,
        "payload_bytes": None if payload is None else len(payload),
        "payload_digest": (
            None if payload is None else hashlib.sha256(payload).hexdigest()
        ),
        "file": filename,
        "offset": offset,
        "length": length,
        "stated_digest": fields.get("warc-payload-digest"),
    }
    return entry | _parse_page_ids(record) if record else entry


def _scan(batches: Batches, folder: str) -> Iterator[dict]:
    file_system, path = _resolve_filesystem(folder)
    for filename in (
        filename for batch in batches for filename in batch["file"].to_pylist()
    ):
        with io.BufferedReader(
            file_system.open_input_file(f"{path}/{filename}"), _READ_SPAN_BYTES
        ) as stream:
            entries = (
                _build_index_entry(filename, *item)
                for item in scan_records(stream, filename.endswith(".gz"))
            )
            while entry_batch := list(islice(entries, _ENTRIES_PER_BATCH)):
                yield _columns(entry_batch)


def _resolve_revisits(entries: DataFrame) -> DataFrame:
    """Look up each revisit's original response id, size and digest, joining on the declared digest (any algorithm)."""
    by_digest = Groups(["stated_digest"], within=["file", "offset"])
    resolved_columns = ("refers_to", "payload_bytes", "payload_digest")
    is_revisit = (col("record_type") == "revisit") & col("stated_digest").isNotNull()
    revisits = entries.where(is_revisit).drop(*resolved_columns)
    originals = (
        entries.where(col("record_type") == "response")
        .withColumn("refers_to", col("page_id"))
        .groupBy("stated_digest")
        .agg(F.min(struct(*resolved_columns)).alias("original"))
        .select("stated_digest", "original.*")
    )
    resolved = by_digest.join(
        revisits, by_digest.summarize(revisits).join(originals, "stated_digest"), "left"
    )
    return entries.where(~is_revisit).unionByName(resolved).drop("stated_digest")


def _assign_record_types(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Mark pages with duplicate payloads as revisits and drop their payloads. Aggregates digests, not payloads."""
    original = F.min(when(col("page_id").isNotNull(), struct("page_id", "url"))).alias(
        "original"
    )
    candidates = pages.where(col("payload_bytes") >= min_revisit_bytes)
    duplicates = _BY_DIGEST.summarize(
        candidates, original, count("*").alias("copies")
    ).where(col("copies") > 1)
    is_revisit = col("original").isNotNull() & ~col("page_id").eqNullSafe(
        col("original.page_id")
    )
    return _BY_DIGEST.attach(pages, duplicates, "left").select(
        "page_id",
        "url",
        "payload_bytes",
        "payload_digest",
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        when(is_revisit, col("original.page_id")).alias("refers_to"),
        when(is_revisit, col("original.url")).alias("refers_to_url"),
        when(~is_revisit, col("payload")).alias("payload"),
    )


class WarcArchive:
    """A directory with WARC files under `records` and their index under `index`. `crawl` points to external files."""

    def __init__(
        self, spark: SparkSession, folder: str, crawl: str | None = None
    ) -> None:
        self._spark = spark
        self._index = f"{files.qualify_path(spark, folder)}/index"
        self._records = files.qualify_path(spark, crawl or f"{folder}/records")

    def write(
        self,
        pages: DataFrame,
        *,
        id_col: str = "page_id",
        url_col: str = "url",
        html_col: str = "html",
        captured: datetime | None = None,
        min_revisit_bytes: int = 100,
        file_bytes: int = 2**30,
    ) -> WarcArchive:
        """Write one record per row, timestamped with `captured` (default: now). Fails if the index already exists.

        Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id is
        written as a response and the rest as revisits. Null HTML becomes an empty payload. A null URL is written
        as about:blank, while the index keeps the original URLs. A page with a null id can be a revisit but not
        the target of one. Duplicate rows produce identical records. Pages are never truncated, empty input
        produces an empty index, and other columns are never read.
        """
        payload = text_or_empty(html_col).cast("binary")
        df = pages.select(
            col(id_col).cast("long").alias("page_id"),
            make_valid_utf8(url_col).alias("url"),
            payload.alias("payload"),
            octet_length(payload).cast("long").alias("payload_bytes"),
            sha2(payload, 256).alias("payload_digest"),
        )
        date = (
            (captured or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        files.make_folder(self._spark, self._records)
        write_fn = partial(
            _write, folder=self._records, date=date, file_bytes=file_bytes
        )
        map_partitions(
            _assign_record_types(df, min_revisit_bytes), write_fn, _INDEX_SCHEMA
        ).write.parquet(self._index)
        return self

    def build_index(self) -> WarcArchive:
        """Recursively index existing `.warc` and `.warc.gz` files. Fails if the index already exists.

        Every byte of every file is covered by exactly one row. Unreadable ranges, such as a file compressed as
        a single gzip member, get the type `damaged`. A missing page id defaults to a hash of the record id.
        A revisit whose response is not found has no digest or payload. If there are no files, the index is empty.
        """
        options = {"recursiveFileLookup": True, "pathGlobFilter": "*.{warc,warc.gz}"}
        warc_files = self._spark.read.load(self._records, "binaryFile", **options)
        paths = warc_files.select(
            substr("path", lit(len(self._records) + 2)).alias("file")
        )
        entries = map_partitions(
            paths,
            partial(_scan, folder=self._records),
            f"{_INDEX_SCHEMA}, stated_digest string",
        )
        _resolve_revisits(files.materialize(entries)).write.parquet(self._index)
        return self

    def index(self) -> DataFrame:
        """Return one row per record: its page, type, full payload size and digest, `file`, `offset` and `length`."""
        return self._spark.read.schema(_INDEX_SCHEMA).parquet(self._index)

    def records(self, entries: DataFrame) -> DataFrame:
        """Read the records for the given index entries and verify their digests.

        Returns `page_id`, `url`, `record_type`, `refers_to`, `payload_digest` and `payload`, which is null
        for revisits. A corrupt record fails the read.
        """
        projected = entries.select("file", "offset", "length", *_PASSTHROUGH_COLUMNS)
        spans = spread(
            projected.withColumn("span", floor(col("offset") / _READ_SPAN_BYTES)),
            "file",
            "span",
        )
        return map_partitions(
            spans.sortWithinPartitions("file", "offset"),
            partial(_read, folder=self._records),
            _RECORDS_SCHEMA,
        )

    def pages(self, where: Column | None = None) -> DataFrame:
        """Read the responses and revisits matching `where`. Like `records`, but with revisit payloads resolved."""
        selected = self.index() if where is None else self.index().where(where)
        is_response = col("record_type") == "response"
        revisits = selected.where(col("record_type") == "revisit")
        revisit_digests = _BY_DIGEST.summarize(revisits)
        originals = (
            self.index()
            .where(is_response)
            .join(revisit_digests, "payload_digest", "left_semi")
        )
        payloads = self.records(originals.dropDuplicates(["payload_digest"])).select(
            "payload_digest", "payload"
        )
        revisit_records = self.records(revisits).drop("payload")
        resolved = _BY_DIGEST.join(
            revisit_records, payloads.join(revisit_digests, "payload_digest"), "left"
        )
        return self.records(selected.where(is_response)).unionByName(resolved)
