import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from ratelock.llm.batches import WordBuffer
from ratelock.llm.documents import select_texts
from ratelock.llm.passages import REFERENCE, route_passages
from ratelock.llm.substring_dedup import remove_repeated_spans
from ratelock.llm.suffix_automaton import SuffixAutomaton, build_automaton
from tests.llm.made_up import make_documents_df, sorted_rows, make_prose
from tests.support import index_rows_by_key

PHRASES = st.lists(st.sampled_from("abc"), min_size=1, max_size=12).map(" ".join)


def brute_force_substring_dedup(rows: list[tuple], min_words: int) -> list[tuple]:
    tokenized = [
        (doc_id, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for doc_id, text in rows
    ]
    first_seen: dict[tuple, int] = {}
    for doc_id, words in sorted(row for row in tokenized if row[0] is not None):
        for i in range(len(words) - min_words + 1):
            first_seen.setdefault(tuple(words[i : i + min_words]), doc_id)
    results = []
    for doc_id, words in tokenized:
        starts = range(len(words) - min_words + 1) if doc_id is not None else ()
        removed = {
            i + n
            for i in starts
            if first_seen[tuple(words[i : i + min_words])] < doc_id
            for n in range(min_words)
        }
        results.append(
            (
                doc_id,
                len(words),
                len(removed),
                " ".join(w for i, w in enumerate(words) if i not in removed),
            )
        )
    return results


@settings(deadline=None, database=None)
@given(st.lists(PHRASES, min_size=1, max_size=5), PHRASES, st.integers(0, 5))
def test_matching_statistics_count_only_earlier_documents(references, probe, doc_id):
    packed = build_automaton(
        [text.encode() for text in references], np.arange(len(references))
    )
    actual = SuffixAutomaton.unpack(packed).matching_statistics(
        WordBuffer([probe.encode()]), [doc_id]
    )
    words = probe.split()
    earlier_text = "|".join(references[:doc_id])
    ends = range(1, len(words) + 1)
    assert list(actual) == [
        max(n for n in range(end + 1) if " ".join(words[end - n : end]) in earlier_text)
        for end in ends
    ]


def test_edge_cases_match_brute_force_for_each_join_strategy(spark, either_join):
    rng = random.Random(3)
    passage = make_prose("passage", 30)
    long_text = make_prose("long", 20_000)
    rows = [
        (n, " ".join(rng.choices("ab", k=rng.randint(0, 60)))) for n in range(100, 200)
    ]
    rows += [
        (n, f"{make_prose(n, 20)}\n{passage}\t{make_prose(-n, 9)}")
        for n in range(20, 60)
    ]
    rows += [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, passage),
        (-5, "x " * 2_000),
        (4, "x " * 700),
    ]
    rows += [
        (5, long_text),
        (6, f"before {long_text} after"),
        (7, make_prose("twice")),
        (7, make_prose("twice")),
        (7, passage + " more"),
    ]
    rows += [(8, make_prose("twice")), (8, make_prose("twice")), (9, passage.upper())]
    options = (
        {"shard_words": 3_000, "broadcast_bytes": 40_000, "crowd": 3}
        if either_join == "shuffle"
        else {}
    )
    result_df = remove_repeated_spans(make_documents_df(spark, rows), **options)
    assert sorted_rows(result_df.drop("removed_spans")) == sorted_rows(
        brute_force_substring_dedup(rows, 13)
    )


def test_removes_maximal_spans_and_keeps_repeats_below_min_words(spark):
    rows = [(1, "a b c d e"), (2, "d e f g"), (3, "- a b c d e f g - b c - c d e")]
    rows_by_id = index_rows_by_key(
        remove_repeated_spans(make_documents_df(spark, rows), min_words=3), "doc_id"
    )
    assert (rows_by_id[2].removed_spans, rows_by_id[2].text) == ([], "d e f g")
    assert (rows_by_id[3].removed_spans, rows_by_id[3].text) == (
        [(1, 8), (12, 15)],
        "- - b c -",
    )


def test_passage_shared_by_all_documents_adds_few_reference_words(spark):
    rows = [(n, f"only{n} {make_prose('passage', 40)} mine{n}") for n in range(500)]
    passages = route_passages(
        select_texts(make_documents_df(spark, rows), "doc_id", "text"), 13, 16
    ).collect()
    assert sum(row.n_words for row in passages if row.role & REFERENCE) < 100


def test_removes_duplicates_when_frequent_window_hashes_collide(spark):
    # The Thue-Morse sequence of 1,024 words and its complement have the same polynomial hash modulo 2^64.
    sequence, complement = (
        " ".join(pair[n.bit_count() % 2] for n in range(1_024)) for pair in ("ab", "ba")
    )
    docs = make_documents_df(
        spark,
        [
            (1, sequence),
            (2, sequence),
            (3, complement),
            (4, f"before {complement} after"),
        ],
    )
    passages = route_passages(select_texts(docs, "doc_id", "text"), 1_024, 1).collect()
    assert {row.doc_id for row in passages if row.role & REFERENCE} == {1}
    rows_by_id = index_rows_by_key(
        remove_repeated_spans(docs, min_words=1_024, crowd=1), "doc_id"
    )
    assert [rows_by_id[doc_id].text for doc_id in (1, 2, 3, 4)] == [
        sequence,
        "",
        complement,
        "before after",
    ]


def test_empty_input_returns_empty_output(spark):
    assert remove_repeated_spans(make_documents_df(spark, [])).isEmpty()
