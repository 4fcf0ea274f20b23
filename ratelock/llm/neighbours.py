"""Approximate nearest neighbour search by inner product, using an inverted file (IVF) index with adaptive pruning.

Centroids and the number of lists to probe are fitted on a bounded sample. Every vector is then rotated,
assigned to an inverted list and stored in column blocks. Lists are packed into equal-sized segments, and a large
list spans several. A task scans one segment for one block of the queries that probe it, so neither side is
broadcast and task size does not grow with the data.

A search runs in two passes. The first scans each query's nearest lists. Its k-th best score becomes the lower bound
for the second pass, which can then prune candidates in the remaining lists from the first dimension block onwards.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from ratelock.llm.batches import (
    Batches,
    flatten_list_array,
    map_partitions,
    to_list_array,
    sizes_to_offsets,
    offsets_to_parent_indices,
    find_run_starts,
)
from ratelock.llm.dimension_scan import (
    TopKAccumulator,
    Vectors,
    compute_pruning_thresholds,
)
from ratelock.llm.documents import bounded_sample, deterministic_uniform
from ratelock.llm.groups import Groups
from ratelock.operators.skew import get_shuffle_partitions, spread
from ratelock.sources.files import materialize, create_scratch_folder, scratch_scope
from ratelock.sources.literals import create_literal_table

_SAMPLES_PER_LIST = 16
_KMEANS_STEPS = 8
_HELD_OUT_ROWS = 8000
_TRIAL_QUERIES = 200
_CHUNK_ROWS = 256
_QUERIES_PER_TASK = 1024
_BY_SEGMENT = Groups(["segment"], within=["id"])

# The first pass scans 1/N of the lists that a query probes.
_FIRST_PASS_RARITY = 8

# A query is materialized once per segment it visits, so queries run in waves to bound scratch space.
# Each wave targets as many visits as the index has rows, or this minimum if it is larger.
_MIN_WAVE_VISITS = 1_000_000


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Keep finite, non-zero vectors with a non-null id and deduplicate to one `vector` per `id`."""
    typed_df = df.select(
        col(id_col).cast("long").alias("id"),
        col(vector_col).cast("array<double>").alias("vector"),
    )
    is_finite = forall(
        "vector", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    valid_df = typed_df.where(
        col("id").isNotNull() & is_finite & exists("vector", lambda value: value != 0)
    )
    return valid_df.groupBy("id").agg(F.max("vector").alias("vector"))


def _to_padded_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Convert vectors to matrix rows, zero-padded or truncated to `dimensions`.

    Truncation is safe because components that no indexed vector has cannot contribute to a score.
    """
    values, offsets = flatten_list_array(vectors)
    row = offsets_to_parent_indices(offsets)
    column = np.arange(len(row)) - offsets[row]
    matrix = np.zeros((len(vectors), dimensions))
    in_bounds = column < dimensions
    matrix[row[in_bounds], column[in_bounds]] = values.to_numpy()[in_bounds]
    return matrix


def _norms(matrix: np.ndarray) -> np.ndarray:
    return np.maximum(
        np.hypot.reduce(matrix, axis=1, initial=0), np.finfo(matrix.dtype).tiny
    )


def _chunks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(offset, _CHUNK_ROWS)
        for offset in range(0, batch.num_rows, _CHUNK_ROWS)
    )


@dataclass
class _Quantizer:
    """Coarse quantizer holding a random rotation and the list centroids of the rotated unit vectors."""

    rotation: np.ndarray
    centroids: np.ndarray
    block_dimensions: int

    @classmethod
    def fit(cls, sample: np.ndarray, n_lists: int, block_dimensions: int) -> _Quantizer:
        """Fit centroids with spherical k-means. The sample must be in random order."""
        rotation, _ = np.linalg.qr(
            np.random.default_rng(0).standard_normal((sample.shape[1],) * 2)
        )
        quantizer = cls(rotation, np.empty(0), block_dimensions)
        unit_vectors = quantizer.rotated(sample)
        quantizer.centroids = unit_vectors[:n_lists]
        for _ in range(_KMEANS_STEPS):
            sums = 1e-3 * quantizer.centroids
            np.add.at(sums, quantizer.nearest_list(unit_vectors), unit_vectors)
            quantizer.centroids = sums / _norms(sums)[:, None]
        return quantizer

    def rotated(self, matrix: np.ndarray) -> np.ndarray:
        return (matrix / _norms(matrix)[:, None] @ self.rotation).astype(np.float32)

    def nearest_list(self, unit_vectors: np.ndarray) -> np.ndarray:
        starts = range(0, len(unit_vectors), _CHUNK_ROWS)
        return np.concatenate(
            [
                (unit_vectors[i : i + _CHUNK_ROWS] @ self.centroids.T).argmax(axis=1)
                for i in starts
            ]
        )

    def lists_by_nearness(self, matrix: np.ndarray) -> np.ndarray:
        return np.argsort(
            -self.rotated(matrix) @ self.centroids.T, axis=1, kind="stable"
        )

    def matrix(self, vectors: pa.Array) -> np.ndarray:
        return _to_padded_matrix(vectors, len(self.rotation))

    def in_blocks(self, ids: pa.Array, vectors: pa.Array) -> Vectors:
        originals = self.matrix(vectors)
        padded = np.pad(
            self.rotated(originals),
            ((0, 0), (0, -len(self.rotation) % self.block_dimensions)),
        )
        blocks = padded.reshape(len(originals), -1, self.block_dimensions).swapaxes(
            0, 1
        )
        return Vectors(
            ids.to_numpy(), originals, _norms(originals), np.ascontiguousarray(blocks)
        )

    def probes_for(
        self, queries: np.ndarray, held_out: np.ndarray, k: int, target_recall: float
    ) -> int:
        """Estimate how many lists to probe to reach `target_recall`, using exact neighbours in the held-out set."""
        if not len(queries) or len(held_out) < 10 * k:
            return len(self.centroids)
        # Skip the top match: it may be the query itself, which would inflate the recall estimate.
        nearest = np.argsort(-queries @ held_out.T, axis=1)[:, 1 : k + 1]
        rank_by_list = np.argsort(self.lists_by_nearness(queries), axis=1)
        probe_ranks = np.take_along_axis(
            rank_by_list, self.nearest_list(self.rotated(held_out))[nearest], axis=1
        )
        return int(np.quantile(probe_ranks, target_recall, method="higher")) + 1


@dataclass(frozen=True)
class _SegmentLayout:
    """Layout of the inverted lists, concatenated at `offsets` and split into fixed-size segments."""

    offsets: np.ndarray
    segment_rows: int

    def segment_of(self, lists: np.ndarray, draws: np.ndarray) -> np.ndarray:
        return (
            self.offsets[lists]
            + (draws * np.diff(self.offsets)[lists]).astype(np.int64)
        ) // self.segment_rows

    def segments_of(self, lists: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the segments that each list spans, paired with that list's index in `lists`."""
        start = self.offsets[lists]
        stop = self.offsets[lists + 1]
        first_segment = start // self.segment_rows
        span_offsets = sizes_to_offsets(
            np.where(
                stop > start, (stop - 1) // self.segment_rows - first_segment + 1, 0
            )
        )
        list_idx = offsets_to_parent_indices(span_offsets)
        return (
            first_segment[list_idx] + np.arange(len(list_idx)) - span_offsets[list_idx],
            list_idx,
        )


def _assign_to_lists(batches: Batches, quantizer: Broadcast) -> Iterator[dict]:
    for batch in batches:
        unit_vectors = quantizer.value.rotated(quantizer.value.matrix(batch["vector"]))
        yield {
            "id": batch["id"],
            "vector": batch["vector"],
            "list": quantizer.value.nearest_list(unit_vectors),
        }


def _pack_chunks(
    batches: Batches, quantizer: Broadcast, layout: _SegmentLayout
) -> Iterator[dict]:
    """Serialize rows into chunks of column blocks. Rows must be sorted by `list` and `draw`."""
    for batch in batches:
        vectors, lists = (
            quantizer.value.in_blocks(batch["id"], batch["vector"]),
            batch["list"].to_numpy(),
        )
        segment = layout.segment_of(lists, batch["draw"].to_numpy())
        starts = find_run_starts(segment, lists, np.arange(len(lists)) // _CHUNK_ROWS)
        chunks = [
            vectors.take(rows) for rows in np.split(np.arange(len(lists)), starts[1:])
        ]
        packed = {
            name: [array.tobytes() for array in arrays]
            for name, arrays in zip(Vectors._fields, zip(*chunks))
        }
        yield {"segment": segment[starts], "list": lists[starts]} | packed


def _unpack_chunk(chunk: dict, block_dimensions: int) -> Vectors:
    ids = np.frombuffer(chunk["ids"], np.int64)
    blocks = np.frombuffer(chunk["blocks"], np.float32).reshape(
        -1, len(ids), block_dimensions
    )
    return Vectors(
        ids,
        np.frombuffer(chunk["originals"]).reshape(len(ids), -1),
        np.frombuffer(chunk["norms"]),
        blocks,
    )


def _route_queries(
    batches: Batches, quantizer: Broadcast, layout: _SegmentLayout, turns: range
) -> Iterator[dict]:
    """Emit one row per query and probed segment, with the lists to probe in that segment.

    `turns` selects each query's lists by centroid similarity rank, where 0 is the nearest.
    """
    n_probes = len(turns)
    for queries in (chunk for batch in batches for chunk in _chunks(batch)):
        ranked_lists = quantizer.value.lists_by_nearness(
            quantizer.value.matrix(queries["vector"])
        )
        probed_lists = np.sort(ranked_lists[:, turns], axis=1).ravel()
        segment, probe_idx = layout.segments_of(probed_lists)
        starts = find_run_starts(probe_idx // n_probes, segment)
        routed = queries.take(probe_idx[starts] // n_probes)
        lists = to_list_array(
            probed_lists[probe_idx], np.append(starts, len(probe_idx))
        )
        yield dict(zip(routed.schema.names, routed.columns)) | {
            "segment": segment[starts],
            "lists": lists,
        }


def _scan(
    query_block: pa.Table, chunks: pa.Table, quantizer: _Quantizer, **options
) -> pa.Table:
    """Return the top-k candidates in one segment for each query in a block."""
    if not query_block.num_rows:
        return pa.table(
            {
                "query_id": np.empty(0, np.int64),
                "vec_id": np.empty(0, np.int64),
                "score": np.empty(0),
            }
        )
    ids, vectors, lists = (
        query_block[name].combine_chunks() for name in ("id", "vector", "lists")
    )
    queries = quantizer.in_blocks(ids, vectors)
    list_ids, offsets = flatten_list_array(lists)
    order = np.argsort(list_ids.to_numpy(), kind="stable")
    list_ids = list_ids.to_numpy()[order].astype(np.int64)
    query_idx = offsets_to_parent_indices(offsets)[order]
    top_k = TopKAccumulator(queries, query_block["floor"].to_numpy(), **options)
    for chunk in chunks.sort_by(
        [("list", "ascending"), ("ids", "ascending")]
    ).to_pylist():
        if len(
            active_queries := query_idx[
                slice(*np.searchsorted(list_ids, [chunk["list"], chunk["list"] + 1]))
            ]
        ):
            top_k.scan(active_queries, _unpack_chunk(chunk, quantizer.block_dimensions))
    found = top_k.scores > -np.inf
    return pa.table(
        {
            "query_id": queries.ids[np.nonzero(found)[0]],
            "vec_id": top_k.ids[found],
            "score": top_k.scores[found],
        }
    )


class VectorIndex:
    """A reusable IVF index. Create one with `build`, or open a saved one with `load`."""

    def __init__(
        self,
        chunks: DataFrame,
        quantizer: Broadcast,
        layout: _SegmentLayout,
        held_out: np.ndarray,
        columns: tuple[str, str],
    ) -> None:
        self._chunks = chunks
        self._layout = layout
        self._held_out = held_out
        self._columns = columns
        self._shared = quantizer
        self._quantizer = quantizer.value

    @classmethod
    def build(
        cls,
        df: DataFrame,
        *,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
        max_training_rows: int = 140_000,
        block_dimensions: int = 16,
        segment_rows: int = 8192,
    ) -> VectorIndex:
        """Build an index over the valid vectors in `df` and materialize it in the shared folder.

        The index has about 4 * sqrt(n_rows) lists, capped by how many centroids a sample of at most
        `max_training_rows` vectors can train. Part of that sample is held out to estimate how many lists to probe.

        Rows with a null id, a null or zero vector, or a null or non-finite component are dropped. Shorter vectors
        are zero-padded. Duplicate ids are resolved by keeping the lexicographically greatest vector. Other columns
        are never read.
        """
        vectors = materialize(_select_valid_vectors(df, id_col, vector_col))
        n_rows, dimensions = vectors.agg(count("*"), F.max(size("vector"))).first()
        n_lists = 4 * math.isqrt(n_rows)
        n_sampled = min(n_lists * _SAMPLES_PER_LIST + _HELD_OUT_ROWS, max_training_rows)
        sample = (
            cls._sample(vectors, n_sampled, dimensions) if n_rows else np.ones((1, 1))
        )
        held_out, training = np.split(sample, [min(len(sample) // 2, _HELD_OUT_ROWS)])
        n_lists = max(min(n_lists, len(training) // _SAMPLES_PER_LIST), 1)
        quantizer = df.sparkSession.sparkContext.broadcast(
            _Quantizer.fit(training, n_lists, block_dimensions)
        )

        schema = "id long, vector array<double>, list long"
        assigned_df = materialize(
            map_partitions(
                vectors, partial(_assign_to_lists, quantizer=quantizer), schema
            )
        )
        list_sizes = dict(assigned_df.groupBy("list").count().collect())
        rows_per_segment = (
            math.ceil(n_rows / math.ceil(n_rows / segment_rows)) if n_rows else 1
        )
        layout = _SegmentLayout(
            sizes_to_offsets([list_sizes.get(i, 0) for i in range(n_lists)]),
            rows_per_segment,
        )

        salted_df = assigned_df.withColumn("draw", deterministic_uniform("place", "id"))
        sorted_df = salted_df.repartitionByRange(
            get_shuffle_partitions(df), "list", "draw"
        ).sortWithinPartitions("list", "draw")
        pack_fn = partial(_pack_chunks, quantizer=quantizer, layout=layout)
        schema = "segment long, list long, " + ", ".join(
            f"{name} binary" for name in Vectors._fields
        )
        chunks = materialize(map_partitions(sorted_df, pack_fn, schema))
        return cls(chunks, quantizer, layout, held_out, (id_col, vector_col))

    def save(self, folder: str) -> None:
        """Save the index for reuse by later Spark applications. Fails if `folder` already contains an index.

        The model is written last, so an interrupted save cannot be loaded.
        """
        model = io.BytesIO()
        np.savez(
            model,
            held_out=self._held_out,
            columns=self._columns,
            **vars(self._quantizer),
            **vars(self._layout),
        )
        self._chunks.write.parquet(f"{folder}/chunks")
        create_literal_table(
            self._chunks.sparkSession, [(model.getvalue(),)], "npz binary"
        ).write.parquet(f"{folder}/model")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> VectorIndex:
        """Load a saved index. Only the model, whose size is bounded by the training sample, is read eagerly."""
        model = np.load(io.BytesIO(spark.read.parquet(f"{folder}/model").first().npz))
        quantizer = _Quantizer(
            model["rotation"], model["centroids"], int(model["block_dimensions"])
        )
        return cls(
            spark.read.parquet(f"{folder}/chunks"),
            spark.sparkContext.broadcast(quantizer),
            _SegmentLayout(model["offsets"], int(model["segment_rows"])),
            model["held_out"],
            tuple(model["columns"].tolist()),
        )

    @staticmethod
    def _sample(vectors: DataFrame, max_rows: int, dimensions: int) -> np.ndarray:
        sampled = bounded_sample(vectors, max_rows, "id").select("vector").toArrow()
        return _to_padded_matrix(sampled["vector"].combine_chunks(), dimensions)

    def search(
        self,
        queries: DataFrame,
        *,
        k: int = 20,
        list_recall: float = 0.97,
        significance: float = 2.6,
        exclude_own_id: bool = True,
    ) -> DataFrame:
        """Return up to `k` approximate nearest neighbours per query as `query_id`, `rank`, `vec_id` and `score`.

        Queries use the same columns, validation and deduplication as `build`. Scores are exact inner products of
        the original vectors in double precision, and ties go to the smaller id. Enough lists are probed to
        cover the fraction `list_recall` of true neighbours, as measured by brute force on the held-out sample;
        1 probes every list. A larger `significance` prunes fewer true neighbours. The result is empty if there
        are no queries or the index is empty.
        """
        quantizer = self._quantizer
        query_df = materialize(_select_valid_vectors(queries, *self._columns))
        dimensions = len(quantizer.rotation)
        n_probes = len(quantizer.centroids)
        if list_recall < 1:
            query_sample = self._sample(query_df, _TRIAL_QUERIES, dimensions)
            n_probes = max(
                quantizer.probes_for(query_sample, self._held_out, k, list_recall),
                self._probes_to_fill(k),
            )
        n_first_pass = max(n_probes // _FIRST_PASS_RARITY, self._probes_to_fill(k))
        thresholds = compute_pruning_thresholds(
            dimensions, quantizer.block_dimensions, significance
        )
        probe = partial(
            self._probe, k=k, shares=thresholds, exclude_own_id=exclude_own_id
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )

        def select_top_k(candidates: DataFrame) -> DataFrame:
            return candidates.select(
                "query_id", rank.alias("rank"), "vec_id", "score"
            ).where(col("rank") <= k)

        def search_wave(wave_df: DataFrame) -> DataFrame:
            candidates = select_top_k(
                probe(wave_df.withColumn("floor", lit(-math.inf)), range(n_first_pass))
            )
            if n_first_pass == n_probes:
                return candidates
            candidates = materialize(candidates)
            lower_bounds = (
                candidates.where(col("rank") == k)
                .select("query_id", "score")
                .toDF("id", "floor")
            )
            second_pass_df = wave_df.join(lower_bounds, "id", "left").fillna(
                {"floor": -math.inf}
            )
            return select_top_k(
                candidates.drop("rank").union(
                    probe(second_pass_df, range(n_first_pass, n_probes))
                )
            )

        folder = create_scratch_folder(queries.sparkSession)
        n_waves = self._n_waves(query_df.count(), n_probes)
        for wave_idx in range(n_waves):
            with scratch_scope():
                wave_df = query_df.where(pmod(F.hash("id"), lit(n_waves)) == wave_idx)
                materialize(search_wave(wave_df)).write.parquet(folder, mode="append")
        return queries.sparkSession.read.parquet(folder)

    def _n_waves(self, n_queries: int, n_probes: int) -> int:
        """Choose the number of query waves so scratch space scales with index size, not queries times rows."""
        n_rows = int(self._layout.offsets[-1])
        n_lists = len(self._quantizer.centroids)
        n_segments = n_rows // self._layout.segment_rows + 1
        n_visits = n_queries * min(n_segments, n_probes * (n_segments // n_lists + 1))
        return n_visits // max(n_rows, _MIN_WAVE_VISITS) + 1

    def _probe(self, query_df: DataFrame, turns: range, **options) -> DataFrame:
        """Return the top-k candidates per query and segment from the lists whose similarity rank is in `turns`."""
        broadcast_quantizer = self._shared
        route_fn = partial(
            _route_queries,
            quantizer=broadcast_quantizer,
            layout=self._layout,
            turns=turns,
        )
        schema = "id long, vector array<double>, floor double, segment long, lists array<int>"
        sides = self._in_tasks(materialize(map_partitions(query_df, route_fn, schema)))

        def scan_segment(query_block: pa.Table, segment: pa.Table) -> pa.Table:
            return _scan(query_block, segment, broadcast_quantizer.value, **options)

        query_groups, chunk_groups = (
            spread(side, "segment", "block").groupBy("segment", "block")
            for side in sides
        )
        return query_groups.cogroup(chunk_groups).applyInArrow(
            scan_segment, "query_id long, vec_id long, score double"
        )

    def _probes_to_fill(self, k: int) -> int:
        """Return the fewest probes guaranteed to cover more than `k` vectors, capped at the number of lists."""
        cumulative_sizes = np.cumsum(np.sort(np.diff(self._layout.offsets)))
        return min(
            int(np.searchsorted(cumulative_sizes, k + 1)) + 1, len(cumulative_sizes)
        )

    def _in_tasks(self, routed_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Hash each segment's queries into blocks and replicate the segment's chunks for each block."""
        n_blocks = ceil(count("*") / _QUERIES_PER_TASK).alias("n_blocks")
        segments = _BY_SEGMENT.summarize(routed_df, n_blocks)
        query_blocks = _BY_SEGMENT.attach(routed_df, segments).withColumn(
            "block", pmod(xxhash64("id"), "n_blocks")
        )
        block_ids = explode(sequence(lit(0).cast("long"), col("n_blocks") - 1))
        return query_blocks, self._chunks.join(segments, "segment").withColumn(
            "block", block_ids
        )

    def recall(self, queries: DataFrame, *, k: int = 20, **options) -> float | None:
        """Measure recall@k of `search` against an exhaustive scan without pruning."""
        exact = self.search(
            queries, k=k, **options | {"list_recall": 1, "significance": 1e9}
        )
        approx = self.search(queries, k=k, **options).select(
            "query_id", "vec_id", lit(1.0).alias("hit")
        )
        return (
            exact.join(approx, ["query_id", "vec_id"], "left")
            .agg(avg(coalesce("hit", lit(0.0))))
            .first()[0]
        )
