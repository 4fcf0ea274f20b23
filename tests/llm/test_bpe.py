import base64
import os
import struct
from hashlib import sha256
from itertools import accumulate, pairwise

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from ratelock.llm.bpe import Tokenizer, Vocabulary
from ratelock.llm.pretokenize import split_pieces
from ratelock.llm.queries import bpe_round_trip, table
from ratelock.sources.literals import create_literal_table
from tests.llm.made_up import make_documents_df, sorted_rows, make_prose

# The vocabulary's published pre-tokenization regex.
PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_TEXTS = st.lists(
    st.sampled_from([*"''' \n\t\xa0\x1c\0stmdrvelS1²é漢!🙂", "'re", "'ll", "  "]),
    max_size=25,
).map("".join)


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    with open(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb"
    ) as vocab_file:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, vocab_file)
        }


@pytest.fixture(scope="module")
def library(ranks) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(EDGE_CASE_TEXTS, min_size=1, max_size=5))
def test_pretokenizer_matches_reference_regex(texts):
    pieces, offsets = split_pieces([text.encode() for text in texts])
    actual = [
        [piece.decode() for piece in pieces.to_pylist()[start:end]]
        for start, end in pairwise(offsets)
    ]
    assert actual == [regex.findall(PRETOKENIZER_PATTERN, text) for text in texts]


def test_encoding_matches_tiktoken_across_unicode_planes(ranks, library):
    code_points = [
        cp
        for cp in (*range(0x3100), *range(0x3100, 0x110000, 53))
        if not 0xD800 <= cp < 0xE000
    ]
    text = "".join(f"{chr(cp)}'s {chr(cp)}" for cp in code_points)
    assert Vocabulary(ranks).encode([text.encode()])["token_ids"].to_pylist() == [
        library.encode_ordinary(text)
    ]


def test_edge_case_rows_match_tiktoken_and_round_trip(spark, library):
    rows = [
        (1, None),
        (2, ""),
        (None, "it's  \n fine "),
        (3, "<|endoftext|>"),
        (3, "<|endoftext|>"),
    ]
    rows += [
        (4, make_prose(4, 50_000)),
        (5, "a" * 20_001),
        (6, " " * 5_000 + "x"),
        (7, "'s" * 3_000),
    ]
    tokenizer = Tokenizer.load(spark)
    actual = tokenizer.encode(make_documents_df(spark, rows)).select(
        "*", tokenizer.decode("token_ids", "token_offsets")
    )

    def build_expected_row(doc_id: int, text: str) -> tuple:
        ids = library.encode_ordinary(text)
        offsets = list(
            accumulate(map(len, library.decode_tokens_bytes(ids)), initial=0)
        )[:-1]
        return doc_id, len(ids), ids, offsets, text.encode()

    assert actual.collect() == [
        build_expected_row(doc_id, text or "") for doc_id, text in rows
    ]


def test_invalid_tokens_and_offsets_decode_to_null_and_invalid_utf8_is_replaced(spark):
    tokenizer = Tokenizer(
        spark, {bytes([byte]): byte for byte in range(256)} | {b"ab": 300}
    )
    rows = [
        ([300, 99], [0, 2]),
        ([300, 99], [0, 1]),
        ([97], []),
        ([299], [0]),
        ([-1], [0]),
        ([None], [0]),
        (None, None),
    ]
    encoded = create_literal_table(spark, rows, "ids array<int>, offsets array<int>")
    decoded = encoded.select(tokenizer.decode("ids", "offsets")).collect()
    assert [text for (text,) in decoded] == [b"abc", *[None] * 5, b""]

    # Deliberately invalid UTF-8.
    malformed_docs = make_documents_df(spark, [(1, "")]).withColumn(
        "text", lit(b"ab\xff").cast("string")
    )
    assert tokenizer.encode(malformed_docs).first().token_ids == [300, 0xEF, 0xBF, 0xBD]
    assert (
        tokenizer.encode(make_documents_df(spark, []))
        .select(tokenizer.decode("token_ids"))
        .collect()
        == []
    )


def test_round_trip_query_digests_match_tiktoken(spark, sample_data, library):
    data_dir = str(sample_data / "sf0.001")
    expected = []
    for doc_id, text in (
        table(spark, data_dir, "documents").select("doc_id", "text").collect()
    ):
        ids = library.encode_ordinary(text)
        digests = (
            sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert sorted_rows(bpe_round_trip(spark, data_dir)) == sorted_rows(expected)
