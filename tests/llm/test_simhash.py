import random

import pytest
from xxhash import xxh64_intdigest

from ratelock.llm.queries import simhash_dedup, table
from ratelock.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicates,
)
from ratelock.sources.literals import create_literal_table
from tests.llm.made_up import (
    connected_components,
    make_documents_df,
    sorted_rows,
    make_prose,
)

ALL_BITS = 2**64 - 1


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    hashes = [
        xxh64_intdigest(b" ".join(words[i : i + 3]), 42)
        for i in range(max(len(words) - 2, bool(words)))
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def within(radius: int):
    return lambda a, b: ((a ^ b) & ALL_BITS).bit_count() <= radius


def brute_force_simhash_groups(rows: list[tuple]) -> list[tuple]:
    hashed = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    components = connected_components({value for _, value in hashed}, within(2))
    return [
        (
            doc_id,
            value,
            min(
                (
                    n
                    for n, other in hashed
                    if other in components[value] and n is not None
                ),
                default=None,
            ),
        )
        for doc_id, value in hashed
    ]


@pytest.mark.parametrize(("radius", "tile_rows"), [(2, 1024), (2, 1), (3, 4), (0, 16)])
def test_tile_pruning_preserves_connected_components(spark, radius, tile_rows):
    rng = random.Random(radius)
    values = [0, -1, -(2**63), *(rng.getrandbits(64) - 2**63 for _ in range(150))]
    for _ in range(450):
        value = rng.choice(values)
        for bit in rng.sample(range(64), rng.randint(1, 4)):
            value ^= -(2**63) if bit == 63 else 1 << bit
        values.append(value)
    df = create_literal_table(spark, [(value,) for value in values], "fingerprint long")
    edges = set(
        map(
            tuple,
            build_fingerprint_edges(
                df, max_distance=radius, tile_rows=tile_rows
            ).collect(),
        )
    )
    assert connected_components(
        values, lambda a, b: (a, b) in edges
    ) == connected_components(values, within(radius))


def test_edge_cases_match_brute_force_and_dedup_keeps_one_row_per_component(spark):
    long_text = make_prose("long", 20_000)
    rows = [
        (5, None),
        (4, " \n"),
        (6, "One"),
        (7, "one  TWO"),
        (8, "one two"),
        (9, "É b c d"),
        (10, "é b c d"),
    ]
    rows += [
        (12, long_text),
        (11, long_text + " and more"),
        (13, "twice over"),
        (13, "twice over"),
        (None, "ONE"),
        (None, "alone"),
    ]
    docs = make_documents_df(spark, rows)
    actual = [
        (row.doc_id, row.fingerprint & ALL_BITS, row.component_id)
        for row in find_near_duplicates(docs).collect()
    ]
    assert sorted_rows(actual) == sorted_rows(brute_force_simhash_groups(rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted_rows(deduplicated_df.select("doc_id")) == sorted_rows(
        (n,) for n in (4, 6, 7, 9, 10, 11, 13, None)
    )


def test_simhash_dedup_query_matches_brute_force(spark, sample_data):
    folder = str(sample_data / "sf0.001")
    expected = brute_force_simhash_groups(
        table(spark, folder, "documents").select("doc_id", "text").collect()
    )
    assert sorted_rows(simhash_dedup(spark, folder)) == sorted_rows(
        (n, f"{v:016x}", c) for n, v, c in expected
    )


def test_empty_input_returns_empty_output(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).isEmpty()
