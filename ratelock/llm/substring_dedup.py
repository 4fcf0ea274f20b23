"""Substring deduplication using suffix automata built over reference shards.

Passages that later documents may repeat are packed into bounded-size shards, and executors build one
suffix automaton per shard. Documents are streamed through the automata to compute matching statistics, and
every maximal match that meets the length threshold is removed.

Streaming every document through every shard would be quadratic in corpus size, so `passages` routes each
part of a document to the only shard that can match it. The most heavily probed automata are broadcast, up to
a byte budget; the rest are shuffled only to the tasks that probe them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    desc,
    explode,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from ratelock.llm.batches import (
    Batches,
    WordBuffer,
    to_byte_strings,
    flatten_list_array,
    map_partitions,
    map_texts,
    to_list_array,
    sizes_to_offsets,
    offsets_to_parent_indices,
    configure_workers,
    find_run_starts,
)
from ratelock.llm.documents import IDENTITY_COLUMNS, row_key, select_texts
from ratelock.llm.groups import Groups
from ratelock.llm.passages import EXPECTED, PROBE, REFERENCE, route_passages
from ratelock.llm.suffix_automaton import SuffixAutomaton, build_automaton
from ratelock.operators.skew import MAX_BROADCAST_BYTES, spread
from ratelock.sources.files import materialize

_MAX_BROADCAST_SHARDS = 1_000
_STREAMED_WORDS_PER_TASK = 500_000
_BY_SHARD = Groups(["shard"], within=["doc_id"])
_BY_WORDS = Groups(["unmatched"], within=["doc_id"])

# Each row is a maximal match, or a window that was expected to match but did not (its words are in `unmatched`).
_SPANS = "doc_id long, version long, start int, stop int, unmatched binary"


def _has_role(role: int) -> Column:
    return col("role").bitwiseAND(role) != 0


def _build_shard_automaton(references: pa.Table) -> pa.Table:
    sorted_refs = references.sort_by("doc_id")
    serialized = build_automaton(
        to_byte_strings(sorted_refs["text"]), sorted_refs["doc_id"].to_numpy()
    )
    return pa.table(
        {
            "shard": sorted_refs["shard"][:1],
            "n_bytes": [len(serialized)],
            "automaton": [serialized],
        }
    )


def _build_automata(passages: DataFrame, shard_words: int) -> tuple[DataFrame, Column]:
    """Return the materialized automata and the expression that maps a passage's `home` to its shard."""
    references = passages.where(_has_role(REFERENCE))
    (n_words,) = references.agg(F.sum("n_words")).first()
    shard = pmod("home", lit((n_words or 0) // shard_words + 1)).alias("shard")
    deduplicated = references.groupBy(shard, "text").agg(
        F.min("doc_id").alias("doc_id")
    )
    configure_workers(passages.sparkSession)
    shards = spread(deduplicated, "shard").groupBy("shard")
    return (
        materialize(
            shards.applyInArrow(
                _build_shard_automaton, "shard long, n_bytes long, automaton binary"
            )
        ),
        shard,
    )


def _find_maximal_matches(
    automaton: SuffixAutomaton, probes: pa.RecordBatch, min_words: int
) -> dict:
    words = WordBuffer(to_byte_strings(probes["text"]))
    match_lengths = automaton.matching_statistics(words, probes["doc_id"].to_pylist())
    probe_idx = offsets_to_parent_indices(words.first)
    n_read = np.arange(len(probe_idx)) + 1 - words.first[probe_idx]
    is_expected = (probes["role"].to_numpy() & EXPECTED != 0)[probe_idx] & (
        n_read >= min_words
    )
    maximal = np.flatnonzero(
        (match_lengths >= min_words)
        & (np.append(match_lengths[1:], 0) <= match_lengths)
    )
    missed = np.flatnonzero(is_expected & (match_lengths < min_words))

    ends = np.concatenate([maximal, missed])
    stop = probes["origin"].to_numpy()[probe_idx[ends]] + n_read[ends]
    return {name: probes[name].take(probe_idx[ends]) for name in IDENTITY_COLUMNS} | {
        "start": stop - np.maximum(match_lengths[ends], min_words),
        "stop": stop,
        "unmatched": pa.array(
            [*[None] * len(maximal), *words.joined(missed + 1 - min_words, missed + 1)],
            pa.binary(),
        ),
    }


def _match_probes(
    batches: Batches, broadcast: Broadcast, min_words: int
) -> Iterator[dict]:
    """Match probes against automata. Rows must be sorted by shard, with a non-broadcast automaton before its probes."""
    current_shard, automaton = None, None
    for batch in batches:
        shards = batch["shard"].to_numpy()
        for start, stop in pairwise([*find_run_starts(shards), batch.num_rows]):
            rows = batch.slice(start, stop - start)
            if shards[start] != current_shard:
                current_shard = shards[start]
                automaton = SuffixAutomaton.unpack(
                    rows["automaton"][0].as_py() or broadcast.value[current_shard]
                )
            probes = rows.filter(rows["text"].is_valid())
            if probes.num_rows:
                yield _find_maximal_matches(automaton, probes, min_words)


def _select_broadcast_automata(
    automata: DataFrame, shard_load: DataFrame, max_bytes: int
) -> dict[int, bytes]:
    """Collect the automata with the most probe words, up to a total size of `max_bytes`."""
    sizes = automata.select("shard", "n_bytes").join(shard_load, "shard")
    ranked = sizes.orderBy(desc("demand"), "shard").take(_MAX_BROADCAST_SHARDS)
    selected = [
        row.shard
        for row, end in zip(ranked, np.cumsum([row.n_bytes for row in ranked]))
        if end <= max_bytes
    ]
    return {
        row.shard: bytes(row.automaton)
        for row in automata.where(col("shard").isin(selected)).collect()
    }


def _colocate_probes_with_automata(
    probes: DataFrame, automata: DataFrame, shard_load: DataFrame
) -> DataFrame:
    """Salt each shard's probes into bounded-size buckets and replicate its automaton to every bucket."""
    buckets = shard_load.select(
        "shard",
        "lanes",
        ceil(col("demand") / _STREAMED_WORDS_PER_TASK).alias("n_pieces"),
    )
    salted = _BY_SHARD.attach(probes, buckets).withColumn(
        "piece", pmod(xxhash64("doc_id", "origin"), "n_pieces")
    )
    replicas = automata.join(buckets, "shard").select(
        "shard",
        "automaton",
        explode(sequence(lit(0).cast("long"), col("n_pieces") - 1)).alias("piece"),
    )
    return spread(
        salted.drop("n_pieces").unionByName(replicas, allowMissingColumns=True),
        "shard",
        "piece",
    )


def _resolve_hash_collisions(spans: DataFrame) -> DataFrame:
    """Return the matches, plus unmatched windows whose exact words occur in an earlier document.

    A window whose hash collides with an earlier, different one has no reference, so its first occurrence is unmatched.
    """
    unmatched = spans.where(col("unmatched").isNotNull())
    doc_ranges = _BY_WORDS.summarize(
        unmatched, F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc")
    )
    shared = _BY_WORDS.attach(
        unmatched, doc_ranges.where(col("first_doc") < col("last_doc"))
    )
    duplicates = shared.where(col("doc_id") > col("first_doc")).select(*spans.columns)
    return spans.where(col("unmatched").isNull()).union(duplicates).drop("unmatched")


def _find_matches(
    passages: DataFrame, min_words: int, shard_words: int, broadcast_bytes: int
) -> DataFrame:
    automata, shard = _build_automata(passages, shard_words)
    probes = passages.where(_has_role(PROBE)).select(
        shard, *IDENTITY_COLUMNS, "origin", "text", "n_words", "role"
    )
    shard_load = materialize(
        _BY_SHARD.summarize(probes, F.sum("n_words").alias("demand"))
    )
    selected = _select_broadcast_automata(automata, shard_load, broadcast_bytes)
    is_broadcast = col("shard").isin(list(selected))
    match_fn = partial(
        _match_probes,
        broadcast=passages.sparkSession.sparkContext.broadcast(selected),
        min_words=min_words,
    )

    def match_partitions(df: DataFrame) -> DataFrame:
        return map_partitions(
            df.sortWithinPartitions("shard", col("automaton").isNull()),
            match_fn,
            _SPANS,
        )

    map_side = probes.where(is_broadcast).withColumn(
        "automaton", lit(None).cast("binary")
    )
    shuffled = _colocate_probes_with_automata(
        probes.where(~is_broadcast), automata, shard_load.where(~is_broadcast)
    )
    return _resolve_hash_collisions(
        materialize(match_partitions(map_side).unionByName(match_partitions(shuffled)))
    )


def _remove_spans(batch: pa.RecordBatch) -> dict:
    words = WordBuffer(to_byte_strings(batch["text"]))
    n_words = words.first[-1]
    matches, offsets = flatten_list_array(batch["matches"])
    start_counts, stop_counts = (
        np.bincount(
            words.first[offsets_to_parent_indices(offsets)] + bound.to_numpy(),
            minlength=n_words + 1,
        )
        for bound in matches.flatten()
    )
    is_removed = np.cumsum(start_counts - stop_counts)[:-1] > 0

    row_idx = offsets_to_parent_indices(words.first)
    run_starts = find_run_starts(row_idx, is_removed)
    start = run_starts[is_removed[run_starts]]
    stop = np.append(run_starts, n_words)[1:][is_removed[run_starts]]
    spans = pa.StructArray.from_arrays(
        [bound - words.first[row_idx[start]] for bound in (start, stop)],
        ["start", "stop"],
    )

    word_sizes = np.diff(words.starts)
    output = words.data[np.repeat(~is_removed, word_sizes)].tobytes()
    return {
        "n_words": words.counts,
        "n_removed": np.diff(sizes_to_offsets(is_removed)[words.first]),
        "removed_spans": to_list_array(spans, np.searchsorted(start, words.first)),
        "text": [
            output[a:b][:-1]
            for a, b in pairwise(
                sizes_to_offsets(word_sizes * ~is_removed)[words.first].tolist()
            )
        ],
    }


def remove_repeated_spans(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_words: int = 13,
    shard_words: int = 50_000,
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
    crowd: int = 16,
) -> DataFrame:
    """Remove every span of at least `min_words` words that also occurs in a document with a smaller id.

    Spans are matched against the original input, before any removal. Returns one row per input row: `doc_id`,
    `n_words`, `n_removed`, `removed_spans` (zero-based word offsets, `stop` exclusive) and `text`, the remaining
    words joined by single spaces. The last three parameters only control how the work is distributed and never
    change the result. Nor do hash collisions: hashes are only used for routing, and removal requires an exact match.

    Null or blank text has no words. Rows with a null id are excluded from matching and keep all their words.
    Rows that share an id, including duplicate rows, are not deduplicated against each other. Long texts are
    split across shards, empty input produces empty output, and other columns are never read.
    """
    texts = select_texts(docs, id_col, text_col).withColumn(
        "text", make_valid_utf8("text")
    )
    passages = route_passages(texts.where(col("doc_id").isNotNull()), min_words, crowd)
    matches = _find_matches(passages, min_words, shard_words, broadcast_bytes)
    row_spans = materialize(
        matches.groupBy(row_key()).agg(
            collect_set(struct("start", "stop")).alias("matches")
        )
    )
    return map_texts(
        texts.select(row_key(), "text")
        .join(row_spans, "row_key", "left")
        .select("row_key.doc_id", "text", "matches"),
        _remove_spans,
        "doc_id long, n_words long, n_removed long, removed_spans array<struct<start: int, stop: int>>, text string",
    )
