import gzip
import io
import re
from hashlib import sha256

import pytest
from pyspark.sql.functions import col

from ratelock.llm.queries import table, warc_round_trip
from ratelock.llm.warc import WarcArchive, coalesce_reads
from ratelock.llm.warc_format import parse_record, scan_records
from tests.llm.made_up import sorted_rows, pages, make_prose

LARGE, SMALL = "é" * 50, "x" * 99

# Synthetic values that mimic a record boundary and a header injection.
EMBEDDED_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
EDGE_CASE_ROWS = [
    (3, "http://a.test/3", LARGE, "revisit", 2),
    (2, "http://a.test/ü 2\r\nWARC-Type: warcinfo", LARGE, "response", None),
    (2, "http://a.test/ü 2\r\nWARC-Type: warcinfo", LARGE, "response", None),
    (None, None, LARGE, "revisit", 2),
    (4, "", SMALL, "response", None),
    (5, None, SMALL, "response", None),
    (6, "http://a.test/6", None, "response", None),
    (None, "http://a.test/", EMBEDDED_WARC_HEADER * 5, "response", None),
    (7, "http://a.test/7", make_prose(7, 300_000), "response", None),
]


def test_edge_case_pages_round_trip(spark, tmp_path, either_join):
    archive = WarcArchive(spark, str(tmp_path / "a b")).write(
        pages(spark, [row[:3] for row in EDGE_CASE_ROWS]), file_bytes=600
    )
    result_df = archive.pages().select(
        "page_id", "url", "payload", "record_type", "refers_to"
    )
    assert sorted_rows(result_df) == sorted_rows(
        (n, url, (html or "").encode(), *rest) for n, url, html, *rest in EDGE_CASE_ROWS
    )
    assert archive.pages(col("page_id") == 3).select("payload").collect() == [
        (LARGE.encode(),)
    ]


def test_indexed_byte_ranges_contain_valid_warc_records(spark, tmp_path):
    archive = WarcArchive(spark, str(tmp_path)).write(
        pages(spark, [row[:3] for row in EDGE_CASE_ROWS[:2]]).coalesce(1)
    )
    (path,) = (tmp_path / "records").iterdir()
    data, headers = path.read_bytes(), {}
    for entry in archive.index().collect():
        header, _, body = gzip.decompress(
            data[entry.offset :][: entry.length]
        ).partition(b"\r\n\r\n")
        version, *lines = header.decode("ascii").split("\r\n")
        fields = headers[entry.record_type] = dict(
            line.split(": ", 1) for line in lines
        )
        assert (
            version == "WARC/1.1"
            and body[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        )
        assert fields["WARC-Type"] == entry.record_type and re.fullmatch(
            r"[\d-]{10}T[\d:]{8}Z", fields["WARC-Date"]
        )
        assert (LARGE.encode() in body) == (entry.record_type == "response")
    assert headers["revisit"]["WARC-Refers-To"] == headers["response"]["WARC-Record-ID"]
    assert gzip.decompress(data).count(b"WARC/1.1\r\n") == 2


def test_decodes_only_selected_records_and_detects_corruption(spark, tmp_path):
    rows = [(n, f"http://a.test/{n}", make_prose(n)) for n in range(3)]
    archive = WarcArchive(spark, str(tmp_path)).write(pages(spark, rows).coalesce(1))
    entry = archive.index().where("page_id = 1").first()
    # Corrupt one record and add an orphan file like those left by a failed task.
    with open(tmp_path / "records" / entry.file, "r+b") as file:
        file.seek(entry.offset + entry.length // 2)
        file.write(b"damaged")
    (tmp_path / "records" / "abandoned.warc.gz").write_bytes(b"cut off")

    assert sorted(archive.pages(col("page_id") != 1).select("page_id").collect()) == [
        (0,),
        (2,),
    ]
    with pytest.raises(Exception, match="decompress"):
        archive.pages().collect()


def test_coalesces_nearby_ranges_up_to_size_limit():
    entries = [
        {"offset": offset, "length": 10} for offset in (0, 10, 25, 41, 51, 61, 71)
    ]
    reads = coalesce_reads(entries, max_gap=5, max_bytes=30)
    assert [[entry["offset"] for entry in read] for read in reads] == [
        [0, 10, 25],
        [41, 51, 61],
        [71],
    ]


def test_round_trip_query_reports_payload_sizes_and_digests(spark, sample_data):
    folder = str(sample_data / "sf0.001")
    payloads = {
        row.page_id: row.html.encode()
        for row in table(spark, folder, "pages").collect()
    }
    expected = [
        (n, len(data), sha256(data).hexdigest(), "response", None)
        for n, data in payloads.items()
    ]
    assert sorted_rows(warc_round_trip(spark, folder)) == sorted_rows(expected)


def test_empty_input_writes_empty_archive_that_cannot_be_overwritten(spark, tmp_path):
    archive = WarcArchive(spark, str(tmp_path)).write(pages(spark, []))
    assert archive.pages().isEmpty()
    with pytest.raises(Exception, match="already exists"):
        archive.write(pages(spark, []))


def make_warc_record(
    record_type: str,
    name: str,
    body: bytes = b"",
    digest: str | None = None,
    http: bytes = b"",
) -> bytes:
    """Build a WARC record as a third-party crawler might write it, with a placeholder digest."""
    block = b"HTTP/1.1 200 OK\r\n%b\r\n%b" % (http, body)
    header = (
        f"WARC/1.0\r\nwarc-type:{record_type}\r\nWARC-Record-ID: <urn:{record_type}:{name}>\r\n"
        f"WARC-Target-URI: <http://b.test/{name}>\r\nWARC-Payload-Digest: sha1:{digest or name}\r\n"
        f"Content-Type: application/http;\r\n\tmsgtype=response\r\nContent-Length: {len(block)}\r\n"
    )
    return b"%b\r\n%b\r\n\r\n" % (header.encode(), block)


@pytest.mark.parametrize(
    ("body", "payload"),
    [
        (b"3\r\none\r\n5;x=1\r\n\r\ntwo\r\n0\r\n\r\n", b"one\r\ntwo"),
        (b"<p>", b"<p>"),
        (b"f" * 30 + b"\r\n",) * 2,
    ],
)
def test_decodes_chunked_body_only_when_framing_is_valid(body, payload):
    assert (
        parse_record(
            make_warc_record(
                "response", "a", body, http=b"Transfer-Encoding: Chunked\r\n"
            )
        ).payload()
        == payload
    )


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_scan_covers_every_byte_and_resumes_after_truncated_record(pack):
    first, second, third = (
        pack(make_warc_record("response", name, make_prose(name, 20_000).encode()))
        for name in "abc"
    )
    # Truncate one record in the middle of the file and another at the end.
    parts = [first, second[:-999], third, first[:40]]
    scanned = list(scan_records(io.BytesIO(b"".join(parts)), pack is gzip.compress))
    assert [length for _, length, _ in scanned] == [len(part) for part in parts]
    assert [record for _, _, record in scanned] == [
        parse_record(first),
        None,
        parse_record(third),
        None,
    ]


def test_indexes_and_reads_third_party_warc_files_in_place(spark, tmp_path):
    crawl_dir = tmp_path / "the crawl"
    (crawl_dir / "day 2").mkdir(parents=True)
    records = [
        make_warc_record("request", "a"),
        make_warc_record("response", "a", b"\xff page"),
        make_warc_record("response", "empty"),
    ]
    (crawl_dir / "one.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (crawl_dir / "day 2/two.warc").write_bytes(
        make_warc_record("revisit", "again", digest="a")
        + make_warc_record("revisit", "elsewhere")
    )
    (crawl_dir / "whole.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    (crawl_dir / "notes.txt").write_text("no archive")

    archive = WarcArchive(
        spark, str(tmp_path / "kept"), crawl=str(crawl_dir)
    ).build_index()
    counts = dict(archive.index().groupBy("record_type").count().collect())
    assert counts == {"request": 1, "response": 2, "revisit": 2, "damaged": 1}
    pages_by_name = {
        row.url.removeprefix("http://b.test/"): row for row in archive.pages().collect()
    }
    payloads = {name: row.payload for name, row in pages_by_name.items()}
    assert payloads == {
        "a": b"\xff page",
        "again": b"\xff page",
        "empty": b"",
        "elsewhere": None,
    }
    assert (
        pages_by_name["again"].refers_to
        == pages_by_name["a"].page_id
        != pages_by_name["again"].page_id
    )


def test_rebuilt_index_matches_original(spark, tmp_path):
    rows = [
        (
            n,
            f"http://a.test/{n}",
            LARGE if n % 3 else make_prose(n) + EMBEDDED_WARC_HEADER,
        )
        for n in range(12)
    ]
    original = WarcArchive(spark, str(tmp_path)).write(
        pages(spark, rows), file_bytes=1_500
    )
    rebuilt = WarcArchive(
        spark, str(tmp_path / "again"), crawl=str(tmp_path / "records")
    ).build_index()
    assert sorted_rows(rebuilt.index()) == sorted_rows(original.index())


def test_empty_crawl_directory_returns_no_pages(spark, tmp_path):
    assert (
        WarcArchive(spark, str(tmp_path / "kept"), crawl=str(tmp_path))
        .build_index()
        .pages()
        .isEmpty()
    )
