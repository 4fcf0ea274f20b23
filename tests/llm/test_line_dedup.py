import random
from collections import Counter

import pytest

from ratelock.llm.line_dedup import LineCountStore, drop_repeated_lines
from tests.llm.made_up import make_documents_df, sorted_rows
from tests.support import InjectedFailure, physical_plan, inject_failure


def brute_force_line_dedup(rows: list[tuple], min_docs: int) -> list[tuple]:
    def normalize(line: str) -> bytes:
        return line.encode().strip().lower()

    doc_lines = [(doc_id, (text or "").split("\n")) for doc_id, text in rows]
    doc_freq = Counter(
        key for _, lines in doc_lines for key in set(map(normalize, lines)) if key
    )
    retained_by_doc = [
        [line for line in lines if doc_freq[normalize(line)] < min_docs]
        for _, lines in doc_lines
    ]
    return [
        (doc_id, len(lines), len(lines) - len(retained), "\n".join(retained))
        for (doc_id, lines), retained in zip(doc_lines, retained_by_doc)
    ]


def test_edge_case_rows_match_brute_force(spark, either_join):
    rng = random.Random(2)
    lines = [
        "",
        " ",
        "Menu",
        " MENU\r",
        "é",
        "É",
        "\xa0menu",
        *(f"line {n}" for n in range(90)),
    ]
    rows = [(n, "\n".join(rng.choices(lines, k=rng.randint(1, 8)))) for n in range(60)]
    rows += [
        (61, None),
        (62, ""),
        (63, "\n"),
        (None, "menu"),
        (64, "only mine\n" * 5),
        *[(65, "thrice\nmenu")] * 3,
    ]
    rows += [(66, "\n".join(f"menu\nrow {n}" for n in range(30_000)))]
    deduplicated_df = drop_repeated_lines(
        make_documents_df(spark, rows), min_docs=3, n_batches=3, fanout=2
    )
    assert sorted_rows(deduplicated_df) == sorted_rows(brute_force_line_dedup(rows, 3))


def test_store_compacts_batches_skips_known_boilerplate_and_recovers_from_failure(
    spark, tmp_path, monkeypatch
):
    def open_store() -> LineCountStore:
        return LineCountStore(spark, str(tmp_path), min_docs=2, fanout=2)

    batches = [
        [(1, "menu\na"), (2, "menu\nb")],
        [(3, "menu\na\nc\nlate")],
        [(4, "menu\nlate\nd")],
    ]
    store = open_store()
    store.add(make_documents_df(spark, batches[0]), 0)
    inject_failure(monkeypatch, LineCountStore, "_compact")
    with pytest.raises(InjectedFailure):
        store.add(make_documents_df(spark, batches[1]), 1)
    store.close()
    (tmp_path / "level1-batches0to1-buckets3-min2-unfinished").mkdir()

    store = open_store()
    for batch_id in (1, 2, 2):
        store.add(make_documents_df(spark, batches[batch_id]), batch_id)
    assert [
        (*run[:3], spark.read.parquet(run.path).count()) for run in store.runs()
    ] == [(1, 0, 1, 5), (0, 2, 2, 2)]
    rows = [row for batch in batches for row in batch]
    assert sorted_rows(store.clean(make_documents_df(spark, rows))) == sorted_rows(
        brute_force_line_dedup(rows, 2)
    )
    assert "Exchange" not in physical_plan(store._merged(store.runs()))


def test_existing_store_accepts_lower_threshold_and_rejects_higher(spark, tmp_path):
    rows = [(1, "menu\na"), (2, "menu\na"), (3, "menu\nb")]
    LineCountStore(spark, str(tmp_path), min_docs=3).add(
        make_documents_df(spark, rows), 0
    )
    deduplicated_df = LineCountStore(spark, str(tmp_path), min_docs=2).clean(
        make_documents_df(spark, rows)
    )
    assert sorted_rows(deduplicated_df) == sorted_rows(brute_force_line_dedup(rows, 2))
    with pytest.raises(ValueError, match="stopped counting at 3"):
        LineCountStore(spark, str(tmp_path), min_docs=4)


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(make_documents_df(spark, []), n_batches=1).isEmpty()
