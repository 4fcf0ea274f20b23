"""End-to-end tests for every CLI command. All pages and texts are synthetic."""

import itertools
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ratelock.llm.cli import main
from tests.llm.made_up import make_junk_text, make_prose


@pytest.fixture
def stored(tmp_path):
    """Provide a function that writes columns to a new Parquet file and returns its path."""
    paths = (str(tmp_path / f"table{i}.parquet") for i in itertools.count())

    def write_parquet(**columns) -> str:
        pq.write_table(pa.table(columns), path := next(paths))
        return path

    return write_parquet


def run(command: str, source: str, *options: str) -> list[dict]:
    main([command, source, output := f"{source}-{command}", *options])
    return sorted(
        pq.read_table(output).to_pylist(), key=lambda row: list(row.values())[:2]
    )


def test_archive_round_trip_and_text_extraction(stored, tmp_path):
    page = {
        "page_id": 1,
        "url": "https://site.test/a",
        "html": f"<html><body><p>{make_prose(1)}</p></body></html>",
    }
    main(
        [
            "archive",
            stored(**{name: [value] for name, value in page.items()}),
            archive := str(tmp_path / "archive"),
        ]
    )
    assert run("unarchive", archive) == [page]
    main(["index-crawl", archive, index := str(tmp_path / "index")])
    assert run("unarchive", index, f"--crawl={archive}") == [page]
    assert [row["text"] for row in run("extract-text", f"{archive}-unarchive")] == [
        make_prose(1)
    ]


@pytest.mark.parametrize(
    ("command", "option", "left"),
    [
        ("drop-copies", "--prefer-longest", ["a  b c", "A b c"]),
        ("drop-near-copies", "--max-distance=0", ["a b c"]),
        ("drop-spans", "--min-words=2", ["a b c", "", "A"]),
        ("drop-lines", "--min-docs=2", ["", "a  b c", ""]),
    ],
)
def test_dedup_commands_respect_options(stored, command, option, left):
    docs = stored(page_id=[1, 2, 3], text=["a b c", "a  b c", "A b c"])
    assert [
        row["text"] for row in run(command, docs, "--id-col=page_id", option)
    ] == left


def test_quality_filter_removes_junk_using_labels_and_urls(stored):
    ids = list(range(60))
    docs = stored(
        doc_id=ids,
        text=[make_prose(n) if n % 2 else make_junk_text(n) for n in ids],
        url=["https://site.test/a/b"] * 60,
    )
    labels = stored(doc_id=ids[:50], quality=[n % 2 for n in ids[:50]])
    assert [
        row["doc_id"]
        for row in run("filter-quality", docs, f"--labels={labels}", "--url-col=url")
    ] == ids[1::2]
    main(["fit-quality", docs, model := f"{docs}.json", f"--labels={labels}"])
    assert [
        row["doc_id"]
        for row in run("apply-quality", docs, f"--model={model}", "--url-col=url")
    ] == ids[1::2]


def test_mix_respects_weights_and_output_can_be_encoded(stored):
    docs = stored(
        doc_id=list(range(48)), text=["Hello world"] * 48, source=["web", "books"] * 24
    )
    mixed = run("mix", docs, '--weights={"web": 3, "books": 1}', "--max-phases=1")
    assert Counter(row["source"] for row in mixed) == {"web": 24, "books": 8}
    assert [row["token_offsets"] for row in run("encode", f"{docs}-mix")] == [
        [0, 5]
    ] * 32


@pytest.mark.parametrize("indexed", [False, True])
def test_search_returns_top_k_by_inner_product(stored, indexed):
    vectors = stored(vec_id=[1, 2, 3], embedding=[[1.0, 0.0], [0.0, 2.0], [0.0, 1.0]])
    if indexed:
        main(["index-vectors", vectors, vectors := f"{vectors}-index"])
    results = run(
        "search",
        vectors,
        f"--queries={stored(vec_id=[9], embedding=[[0.0, 1.0]])}",
        "--k=2",
    )
    assert [(row["query_id"], row["vec_id"], row["score"]) for row in results] == [
        (9, 2, 2.0),
        (9, 3, 1.0),
    ]


def test_filter_urls_applies_blocklist_and_allowlist_files(stored, tmp_path):
    (blocklist := tmp_path / "block.txt").write_text(
        "# shops\nshop.test  # and all below it\n\n"
    )
    (allowlist := tmp_path / "allow.txt").write_text("shop.test/help/\r\n")
    urls = ["https://news.test/", "https://www.shop.test/", "https://shop.test/help/a"]
    filtered = run(
        "filter-urls",
        stored(page_id=[1, 2, 3], url=urls),
        f"--block={blocklist}",
        f"--allow={allowlist}",
    )
    assert [row["page_id"] for row in filtered] == [1, 3]


def test_clustering_and_negative_mining(stored):
    vectors = stored(
        vec_id=[1, 2, 3], embedding=[[1.0], [1.25], [0.5]], label=["a", "a", "b"]
    )
    main(
        [
            "cluster",
            vectors,
            output := f"{vectors}-clusters",
            "--clusters=1",
            "--dims=1",
        ]
    )
    assert pq.read_table(f"{output}/clusters")["centroid"].to_pylist() == [[234]]
    assert pq.read_table(f"{output}/members").num_rows == 3
    new_vectors = stored(vec_id=[4], embedding=[[1.0]])
    main(
        [
            "cluster",
            new_vectors,
            f"{new_vectors}-assigned",
            "--clusters=1",
            "--dims=1",
            "--iterations=0",
            f"--start={output}",
        ]
    )
    assert pq.read_table(f"{new_vectors}-assigned/members").to_pylist() == [
        {"vec_id": 4, "cluster": 0, "distance": 22**2}
    ]
    (triplet,) = run("mine-negatives", vectors, "--anchors=vec_id = 1")
    assert (triplet["anchor_id"], triplet["positive_id"], triplet["negative_id"]) == (
        1,
        2,
        3,
    )


def test_rejects_existing_output_path(stored, tmp_path):
    with pytest.raises(SystemExit):
        main(["drop-copies", stored(doc_id=[1], text=["a"]), str(tmp_path)])
