"""Passage routing for substring deduplication: co-locate possible matches without sending text to every shard.

Each window of words has an anchor (minimizer), the smallest hash among its n-grams. Identical windows
have the same anchor, and adjacent windows usually share one. A window whose anchor occurs in only one
document cannot be a cross-document duplicate. The rest are extracted as passages and keyed by `home`, a
partition key for the document block where the anchor first occurs. All occurrences of a window therefore
share a key, and copied text stays in long passages. Anchors are only used for routing; the automata verify
whether the words match.

A hot anchor would cause unbounded partition skew. Its windows are rerouted by their full-window hash, and
only the first occurrence of each hash serves as a reference. Later occurrences are flagged as expected
to match, so that hash collisions are detected and can be resolved by comparing text.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    floor,
    lit,
    min_by,
    sort_array,
    struct,
    when,
    xxhash64,
)

from ratelock.llm.batches import (
    WordBuffer,
    to_byte_strings,
    flatten_list_array,
    map_texts,
    offsets_to_parent_indices,
    find_run_starts,
)
from ratelock.llm.documents import IDENTITY_COLUMNS
from ratelock.llm.groups import Groups
from ratelock.sources.files import materialize

# A passage's role is a bitmask. CROWDED (no bits set): has a hot anchor and is rerouted. REFERENCE: added to an
# automaton. PROBE: streamed against an automaton. EXPECTED: its window hashes also occur in an earlier document.
CROWDED, REFERENCE, PROBE, EXPECTED = 0, 1, 2, 4

_BLOCK_WORDS = 512
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BY_ANCHOR = Groups(["anchor"], within=["doc_id"])

# `origin` is a passage's word offset in its document, and `start` is relative to `origin`.
_ANCHORS_SCHEMA = "doc_id long, origin int, anchor long, start int, size int"
_PASSAGES_SCHEMA = "doc_id long, version long, origin int, text string, n_words int, home long, role int"


def _find_anchors(batch: pa.RecordBatch, window: int, gram: int) -> dict:
    """Return one row per run of consecutive windows that start in the same block and share an anchor."""
    words = WordBuffer(to_byte_strings(batch["text"]))
    n_words = words.first[-1]
    word_hashes = np.concatenate([words.hashes(), np.zeros(window, np.uint64)])
    ngram_hashes = np.zeros(n_words + window - gram, np.uint64)
    for shift in range(gram):
        ngram_hashes *= _ODD_MULTIPLIER
        ngram_hashes += word_hashes[shift : shift + len(ngram_hashes)]
    anchor = ngram_hashes[:n_words].copy()
    for shift in range(1, window - gram + 1):
        np.minimum(anchor, ngram_hashes[shift : shift + n_words], out=anchor)

    row = offsets_to_parent_indices(words.first)
    start = np.arange(n_words) - words.first[row]
    in_bounds = start + window <= words.counts[row]
    row = row[in_bounds]
    start = start[in_bounds]
    anchor = anchor[in_bounds]
    run_starts = find_run_starts(anchor, row, start // _BLOCK_WORDS)
    return {
        "doc_id": batch["doc_id"].take(row[run_starts]),
        "origin": batch["origin"].take(row[run_starts]),
        "anchor": anchor[run_starts].view(np.int64),
        "start": start[run_starts],
        "size": np.diff(run_starts, append=len(row)) + window - 1,
    }


def _extract_passages(batch: pa.RecordBatch) -> dict:
    """Extract the spans in `marks` as passages, merging overlapping spans with the same block, `home` and `role`."""
    words = WordBuffer(to_byte_strings(batch["text"]))
    spans, offsets = flatten_list_array(batch["marks"])
    row = offsets_to_parent_indices(offsets)
    start, size, home, role = (field.to_numpy() for field in spans.flatten())
    # Rows with duplicate ids receive each other's spans. In-bounds spans only add extra passages, which is harmless.
    in_bounds = start + size <= words.counts[row]
    row, start, stop, home, role = (
        values[in_bounds] for values in (row, start, start + size, home, role)
    )
    island_ids = np.cumsum(start > np.roll(stop, 1))
    run_starts = find_run_starts(row, home, role, start // _BLOCK_WORDS, island_ids)
    row, start, stop = (
        row[run_starts],
        start[run_starts],
        np.maximum.reduceat(stop, run_starts),
    )
    return {name: batch[name].take(row) for name in IDENTITY_COLUMNS} | {
        "origin": batch["origin"].to_numpy()[row] + start,
        "text": pa.array(
            words.joined(words.first[row] + start, words.first[row] + stop), pa.binary()
        ),
        "n_words": stop - start,
        "home": home[run_starts],
        "role": role[run_starts],
    }


def _route_by_anchor(df: DataFrame, window: int, gram: int, role: Column) -> DataFrame:
    """Extract passages around anchors that occur in multiple documents, assigning each a `home` key and `role`."""
    text_df = df.select("doc_id", "origin", "text")
    anchors = materialize(
        map_texts(
            text_df, partial(_find_anchors, window=window, gram=gram), _ANCHORS_SCHEMA
        )
    )
    shared_anchors = _BY_ANCHOR.summarize(
        anchors,
        F.min("doc_id").alias("first_doc"),
        min_by("start", "doc_id").alias("first_start"),
        F.max("doc_id").alias("last_doc"),
        count("*").alias("uses"),
    ).where(col("first_doc") < col("last_doc"))
    home = when(role == CROWDED, 0).otherwise(
        xxhash64("first_doc", floor(col("first_start") / _BLOCK_WORDS))
    )
    span = struct("start", "size", home.alias("home"), role.alias("role"))
    spans = (
        _BY_ANCHOR.attach(anchors, shared_anchors)
        .groupBy("doc_id", "origin")
        .agg(sort_array(collect_set(span)).alias("marks"))
    )
    return materialize(
        map_texts(
            df.join(materialize(spans), ["doc_id", "origin"]),
            _extract_passages,
            _PASSAGES_SCHEMA,
        )
    )


def route_passages(docs: DataFrame, window: int, skew_threshold: int) -> DataFrame:
    """Return passages covering every duplicate window in `docs`, with its first occurrence under the same `home` key.

    An anchor with more than `skew_threshold` occurrences is treated as a hot key, which limits the references per
    `home` to about `skew_threshold` blocks of words. Among hot-key windows with the same 64-bit hash, only the first
    serves as a reference, and the others are flagged `EXPECTED`.
    """
    doc_id = col("doc_id")
    probe, expected = (
        when(doc_id > col("first_doc"), flag).otherwise(0) for flag in (PROBE, EXPECTED)
    )
    ref_unless_last = when(doc_id < col("last_doc"), REFERENCE).otherwise(0)
    ref_if_first = when(doc_id == col("first_doc"), REFERENCE).otherwise(0)

    role = when(col("uses") > skew_threshold, CROWDED).otherwise(
        ref_unless_last + probe
    )
    coarse = _route_by_anchor(
        docs.withColumn("origin", lit(0)), window, (window + 1) // 2, role
    )
    fine = _route_by_anchor(
        coarse.where(col("role") == CROWDED),
        window,
        window,
        ref_if_first + probe + expected,
    )
    return coarse.where(col("role") != CROWDED).unionByName(fine)
