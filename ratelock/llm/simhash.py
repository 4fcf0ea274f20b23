"""Near-duplicate detection with SimHash, using an exact, tiled comparison of fingerprints.

Fingerprints at Hamming distance r have popcounts at most r apart. Distinct fingerprints are therefore
packed into tiles of equal popcount, tile pairs whose popcounts differ by more than r are pruned, and
the remaining pairs are compared exhaustively with XOR and popcount.

A single popcount would still leave a third of all pairs. The bound also holds for the summed popcount
differences of the fingerprint's segments, which prunes far more. The number of segments grows with the
corpus, so that fingerprints with equal popcounts fill about one tile, and each tile finds its few
candidate tiles by an equi-join. The matches are the same for any number of segments.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    explode,
    lit,
    shiftleft,
    shiftrightunsigned,
    struct,
)
from xxhash import xxh64_intdigest

from ratelock.llm.batches import (
    Batches,
    WordBuffer,
    to_byte_strings,
    map_partitions,
    map_texts,
    sizes_to_offsets,
    offsets_to_parent_indices,
    find_run_starts,
)
from ratelock.llm.components import find_component_roots
from ratelock.llm.documents import (
    IDENTITY_COLUMNS,
    id_sort_keys,
    filter_by_identity,
    select_texts,
)
from ratelock.llm.groups import Groups
from ratelock.operators.skew import get_shuffle_partitions, spread
from ratelock.sources.files import materialize

_SEED = 42
_MAX_PARTS = 16
_MAX_NEIGHBOURS = 1_000
_COMPARE_CHUNK_ROWS = 64
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)

_BY_FINGERPRINT = Groups(["fingerprint"], within=IDENTITY_COLUMNS)
_BY_ROOT = Groups(["root"], within=IDENTITY_COLUMNS)


def _fingerprint_batch(batch: pa.RecordBatch, shingle_words: int) -> dict:
    words = WordBuffer([text.lower() for text in to_byte_strings(batch["text"])])
    n_shingles = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    shingle_offsets = sizes_to_offsets(n_shingles)
    row_idx = offsets_to_parent_indices(shingle_offsets)
    starts = np.arange(len(row_idx)) + (words.first - shingle_offsets)[row_idx]
    shingles = words.joined(
        starts, np.minimum(starts + shingle_words, words.first[row_idx + 1])
    )
    hashes = np.array([xxh64_intdigest(shingle, _SEED) for shingle in shingles], "<u8")

    bin_offsets = 256 * row_idx
    hash_bytes = hashes.view(np.uint8).reshape(-1, 8)
    histograms = (
        np.bincount(bin_offsets + b, minlength=256 * batch.num_rows).reshape(-1, 256)
        for b in hash_bytes.T
    )
    votes = np.hstack([histogram @ _BITS_OF_BYTE for histogram in histograms])
    return {
        "fingerprint": np.packbits(
            2 * votes > n_shingles[:, None], axis=1, bitorder="little"
        )
        .view("<i8")
        .ravel()
    }


def compute_fingerprints(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
) -> DataFrame:
    """Return each row's `doc_id`, `version` and 64-bit SimHash `fingerprint`.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's word shingles, duplicates
    included, after ASCII lower-casing. A text shorter than `shingle_words` is a single shingle, and a text
    without words has fingerprint zero.
    """
    hash_fn = partial(_fingerprint_batch, shingle_words=shingle_words)
    return map_texts(
        select_texts(docs, id_col, text_col),
        hash_fn,
        "doc_id long, version long, fingerprint long",
    )


class _PopcountGrid:
    """Buckets fingerprints into cells by their per-segment popcounts, which form the digits of the cell id."""

    def __init__(self, n_segments: int, radius: int) -> None:
        self._parts = list(
            pairwise(64 * segment // n_segments for segment in range(n_segments + 1))
        )
        self._base = math.ceil(64 / n_segments) + radius + 1
        offsets = [(0, radius)]
        for _ in self._parts:
            offsets = [
                (offset * self._base + d, budget - abs(d))
                for offset, budget in offsets
                for d in range(-budget, budget + 1)
            ]
        # Keep only non-negative offsets, so that each pair of cells is compared once.
        self.steps = [offset for offset, _ in offsets if offset >= 0]

    @classmethod
    def fitting(cls, n_tiles: float, radius: int) -> _PopcountGrid:
        """Build the grid with the fewest segments that spreads random fingerprints over about `n_tiles` cells."""
        for n_segments in range(1, _MAX_PARTS + 1):
            grid = cls(n_segments, radius)
            if (math.pi * 64 / n_segments) ** (n_segments / 2) >= n_tiles or len(
                grid.steps
            ) * radius >= _MAX_NEIGHBOURS:
                break
        return grid

    def of(self, fingerprint: Column) -> Column:
        """Return a fingerprint's cell id."""
        cell = lit(0).cast("long")
        for low, high in self._parts:
            cell = cell * self._base + bit_count(
                shiftleft(shiftrightunsigned(fingerprint, low), 64 - high + low)
            )
        return cell


def _pack_tiles(batches: Batches, tile_rows: int) -> Iterator[dict]:
    """Pack distinct fingerprints, already sorted by cell, into tiles. A tile's id is its first fingerprint."""
    for batch in batches:
        cells, fingerprints = batch["cell"].to_numpy(), batch["fingerprint"].to_numpy()
        starts = find_run_starts(cells, np.arange(len(cells)) // tile_rows)
        tiles = [tile.tobytes() for tile in np.split(fingerprints, starts[1:])]
        yield {"cell": cells[starts], "tile": fingerprints[starts], "members": tiles}


def _find_close_pairs(
    left: np.ndarray, right: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of pairs within Hamming distance `radius`, comparing in chunks that fit in the CPU cache."""
    matches = [
        np.flatnonzero(
            np.bitwise_count(left[i : i + _COMPARE_CHUNK_ROWS, None] ^ right) <= radius
        )
        + i * len(right)
        for i in range(0, len(left), _COMPARE_CHUNK_ROWS)
    ]
    return np.divmod(np.concatenate(matches), len(right))


def _spanning_forest_edges(src: np.ndarray, dst: np.ndarray) -> dict:
    """Reduce the edges to at most one per node, preserving the connected components."""
    nodes, endpoints = np.unique(
        np.stack([src, dst]).view(np.int64), return_inverse=True
    )
    root = np.arange(len(nodes))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    is_child = nodes[root] != nodes
    return {"a": nodes[is_child], "b": nodes[root][is_child]}


def _compare_tiles(batches: Batches, radius: int) -> Iterator[dict]:
    for batch in batches:
        forests = []
        for tile_pair in zip(
            batch["members"].to_pylist(), batch["visitors"].to_pylist()
        ):
            left, right = (np.frombuffer(tile, np.uint64) for tile in tile_pair)
            left_idx, right_idx = _find_close_pairs(left, right, radius)
            if (is_distinct := left[left_idx] != right[right_idx]).any():
                forests.append(
                    _spanning_forest_edges(
                        left[left_idx][is_distinct], right[right_idx][is_distinct]
                    )
                )
        if forests:
            yield _spanning_forest_edges(
                *(np.concatenate([edges[col] for edges in forests]) for col in "ab")
            )


def build_fingerprint_edges(
    fingerprints: DataFrame, *, max_distance: int = 2, tile_rows: int = 1024
) -> DataFrame:
    """Build edges `(a, b)` with the same connected components as all `fingerprint` pairs within `max_distance`."""
    distinct = materialize(fingerprints.select("fingerprint").distinct())
    grid = _PopcountGrid.fitting(distinct.count() / tile_rows, max_distance)
    sorted_by_cell = (
        distinct.withColumn("cell", grid.of(F.col("fingerprint")))
        .repartitionByRange(get_shuffle_partitions(fingerprints), "cell", "fingerprint")
        .sortWithinPartitions("cell", "fingerprint")
    )
    pack_fn = partial(_pack_tiles, tile_rows=tile_rows)
    tiles = materialize(
        map_partitions(sorted_by_cell, pack_fn, "cell long, tile long, members binary")
    )

    # Pair tile ids first, then join in their contents by tile id, so that a dense cell does not become a hot key.
    probes = tiles.select(
        "cell", "tile", explode(lit(grid.steps).cast("array<long>")).alias("step")
    ).select(
        (F.col("cell") + F.col("step")).alias("cell"),
        "step",
        F.col("tile").alias("visitor"),
    )
    candidate_pairs = (
        tiles.select("cell", "tile")
        .join(probes.hint("merge"), "cell")
        .where((F.col("step") > 0) | (F.col("visitor") <= F.col("tile")))
        .join(
            tiles.select(
                F.col("tile").alias("visitor"), F.col("members").alias("visitors")
            ).hint("merge"),
            "visitor",
        )
    )
    tile_pairs = spread(candidate_pairs.select("tile", "visitors"), "tile").join(
        tiles.hint("merge"), "tile"
    )
    return map_partitions(
        tile_pairs.select("members", "visitors"),
        partial(_compare_tiles, radius=max_distance),
        "a long, b long",
    )


def find_near_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Group documents into connected components of fingerprints within Hamming distance `max_distance`.

    Returns one row per input row: `doc_id`, `fingerprint`, `component_id` (the component's smallest id), `kept`
    (true for that document) and `version`.

    Null and blank texts have fingerprint zero and are matched normally; a tied bit is 0. Null ids sort
    last, so `component_id` is null only if all ids in the component are. Duplicate rows get the same result.
    Long texts are not truncated, empty input gives empty output, and other columns are never read.
    """
    hashed = materialize(
        compute_fingerprints(
            docs, id_col=id_col, text_col=text_col, shingle_words=shingle_words
        )
    )
    roots = find_component_roots(
        build_fingerprint_edges(hashed, max_distance=max_distance)
    )
    root_lookup = _BY_FINGERPRINT.summarize(hashed).join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint"
    )
    with_roots = _BY_FINGERPRINT.attach(hashed, root_lookup, "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    sort_key = struct(*id_sort_keys())
    return _BY_ROOT.with_summary(with_roots, F.min(sort_key).alias("best")).select(
        "doc_id",
        "fingerprint",
        F.col("best.doc_id").alias("component_id"),
        (sort_key == F.col("best")).alias("kept"),
        "version",
    )


def drop_near_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **options
) -> DataFrame:
    """Keep one row per component found by `find_near_duplicates` under these options, preserving all columns."""
    groups = find_near_duplicates(docs, id_col=id_col, text_col=text_col, **options)
    return filter_by_identity(docs, groups.where("kept"), id_col, text_col, once=True)
