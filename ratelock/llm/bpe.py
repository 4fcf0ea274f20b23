"""Shuffle-free byte-level BPE encoding and decoding with a pretrained vocabulary.

`pretokenize` splits a whole batch into pieces at once. Each distinct piece is merged only once, and a
bounded LRU cache reuses frequent results across batches. Every token keeps its byte offset, which aligns
it with the source text and lets decoding detect a vocabulary mismatch.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Callable
from functools import cached_property, lru_cache
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from ratelock.llm.batches import (
    to_byte_strings,
    flatten_list_array,
    map_texts,
    to_list_array,
    sizes_to_offsets,
    offsets_to_parent_indices,
    configure_workers,
)
from ratelock.llm.documents import text_or_empty
from ratelock.llm.pretokenize import split_pieces

_MAX_TOKENS = 1_000_000
_PIECE_CACHE_SIZE = 2**18
_MAX_CACHED_BYTES = 64

_ENCODED_SCHEMA = (
    "doc_id long, n_tokens long, token_ids array<int>, token_offsets array<int>"
)


def _merge(piece: bytes, ranks: dict[bytes, int]) -> tuple[int, ...]:
    """Merge the lowest-ranked adjacent pair, leftmost first, until no merges remain. Runs in O(n log n)."""
    if piece in ranks:
        return (ranks[piece],)
    size, get_rank = len(piece), ranks.get
    token_ends = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    heap = [
        (rank, i, i + 1, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(piece[i : i + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if token_ends[start] != middle or token_ends[middle] != end:
            continue
        token_ends[start], token_ends[middle], prev_starts[end] = end, 0, start
        left, right = prev_starts[start], token_ends[end]
        if start and (rank := get_rank(piece[left:end])) is not None:
            heapq.heappush(heap, (rank, left, start, end))
        if end < size and (rank := get_rank(piece[start:right])) is not None:
            heapq.heappush(heap, (rank, start, end, right))
    return tuple(
        [ranks[piece[start:end]] for start, end in zip(range(size), token_ends) if end]
    )


class Vocabulary:
    """A BPE vocabulary in which each token's rank is also its id. Must include all 256 single-byte tokens."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = ranks

    @cached_property
    def _cached_merge(self) -> Callable[[bytes], tuple[int, ...]]:
        return lru_cache(_PIECE_CACHE_SIZE)(lambda piece: _merge(piece, self._ranks))

    @cached_property
    def _tokens(self) -> pa.Array:
        """Token bytes indexed by id. Unused ids map to empty bytes, and the last id is always an unused sentinel."""
        tokens_by_rank = {rank: token for token, rank in self._ranks.items()}
        return pa.array(
            [tokens_by_rank.get(rank, b"") for rank in range(max(tokens_by_rank) + 2)],
            pa.binary(),
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        return pc.binary_length(self._tokens).to_numpy()

    def _byte_offsets(self, ids: np.ndarray, row_splits: np.ndarray) -> np.ndarray:
        offsets = sizes_to_offsets(self._token_bytes.take(ids))
        return offsets[:-1] - np.repeat(offsets[row_splits[:-1]], np.diff(row_splits))

    def encode(self, texts: list[bytes]) -> dict:
        """Encode UTF-8 texts into the `n_tokens`, `token_ids` and `token_offsets` columns."""
        pieces, text_splits = split_pieces(texts)
        dict_encoded = pieces.dictionary_encode()
        cached_merge = self._cached_merge
        merged_ids = [
            (
                cached_merge(piece)
                if len(piece) <= _MAX_CACHED_BYTES
                else _merge(piece, self._ranks)
            )
            for piece in dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        ]
        ids_by_piece = to_list_array(
            np.fromiter(chain.from_iterable(merged_ids), np.int32),
            sizes_to_offsets(list(map(len, merged_ids))),
        )
        ids, piece_splits = flatten_list_array(ids_by_piece.take(dict_encoded.indices))
        row_splits = piece_splits[text_splits]
        offsets = self._byte_offsets(ids.to_numpy(), row_splits).astype(np.int32)
        return {
            "n_tokens": np.diff(row_splits),
            "token_ids": to_list_array(ids, row_splits),
            "token_offsets": to_list_array(offsets, row_splits),
        }

    def decode(
        self, token_ids: pa.Array, token_offsets: pa.Array | None = None
    ) -> pa.Array:
        """Decode each list of ids to bytes, returning null for rows with an unknown id or an offset mismatch."""
        values, row_splits = flatten_list_array(token_ids)
        unknown_id = len(self._tokens) - 1
        ids = values.fill_null(unknown_id).to_numpy()
        ids = np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        is_valid = (
            np.bincount(
                offsets_to_parent_indices(row_splits)[self._token_bytes.take(ids) == 0],
                minlength=len(token_ids),
            )
            == 0
        )
        if token_offsets is not None:
            expected, (actual, actual_splits) = self._byte_offsets(
                ids, row_splits
            ), flatten_list_array(token_offsets)
            actual = actual.fill_null(-1).to_numpy()
            row_bounds = zip(
                pairwise(row_splits.tolist()), pairwise(actual_splits.tolist())
            )
            is_valid &= np.array(
                [
                    np.array_equal(expected[a:b], actual[c:d])
                    for (a, b), (c, d) in row_bounds
                ],
                bool,
            )
        return pc.if_else(
            is_valid,
            pc.binary_join(to_list_array(self._tokens.take(ids), row_splits), b""),
            None,
        )


class Tokenizer:
    """A BPE tokenizer that broadcasts its vocabulary to the executors."""

    def __init__(self, spark: SparkSession, ranks: dict[bytes, int]) -> None:
        configure_workers(spark)
        self._vocabulary = spark.sparkContext.broadcast(Vocabulary(ranks))

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> Tokenizer:
        """Load a rank file with one Base64-encoded token and its rank per line, up to one million tokens.

        Defaults to `$TOKENIZER_DIR/byte_bpe_50k.tiktoken`. The file only needs to exist on the driver.
        """
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"),
            "rb",
        ) as rank_file:
            entries = [line.split() for line in islice(rank_file, _MAX_TOKENS + 1)]
        if len(entries) > _MAX_TOKENS:
            raise ValueError(f"The vocabulary has more than {_MAX_TOKENS} tokens")
        return cls(
            spark,
            {
                base64.b64decode(entry[0]): int(entry[1])
                for entry in entries
                if len(entry) == 2
            },
        )

    def encode(
        self,
        docs: DataFrame,
        *,
        id_col: str = "doc_id",
        text_col: str = "text",
        round_trip: bool = False,
    ) -> DataFrame:
        """Tokenize each row into `doc_id`, `n_tokens`, `token_ids` and `token_offsets` (in bytes), preserving order.

        With `round_trip`, the same pass decodes the ids, validates their offsets and adds `decoded_sha256`.

        No special tokens are used. Null or empty text produces no tokens, and invalid UTF-8 is replaced with
        U+FFFD. Null ids and duplicate rows pass through, long texts are not truncated, and empty input returns
        an empty DataFrame. Other columns are never read.
        """
        vocabulary = self._vocabulary

        def encode_batch(batch: pa.RecordBatch) -> dict:
            columns = vocabulary.value.encode(to_byte_strings(batch["text"]))
            if round_trip:
                decoded = vocabulary.value.decode(
                    columns["token_ids"], columns["token_offsets"]
                )
                columns["decoded_sha256"] = [
                    hashlib.sha256(text).hexdigest() for text in decoded.to_pylist()
                ]
            return columns

        texts = docs.select(
            col(id_col).alias("doc_id"),
            make_valid_utf8(text_or_empty(text_col)).alias("text"),
        )
        return map_texts(
            texts,
            encode_batch,
            (
                f"{_ENCODED_SCHEMA}, decoded_sha256 string"
                if round_trip
                else _ENCODED_SCHEMA
            ),
        )

    def decode(
        self, token_ids: Column | str, token_offsets: Column | str | None = None
    ) -> Column:
        """Decode token ids to a binary column. Null lists are treated as empty.

        The result is null if any id is null or unknown. When `token_offsets` is provided, it is also null
        if the decoded offsets do not match, as happens when the ids come from a different vocabulary.
        """
        vocabulary = self._vocabulary

        @arrow_udf("binary")
        def decoded(*columns: pa.Array) -> pa.Array:
            return vocabulary.value.decode(*columns)

        return (
            decoded(token_ids)
            if token_offsets is None
            else decoded(token_ids, token_offsets)
        )
