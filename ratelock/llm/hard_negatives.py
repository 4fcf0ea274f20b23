"""Hard negative mining for contrastive training: rows with a different label that score nearly as high as a positive.

The search is exact. Anchors are hash-partitioned by id into groups and candidates into shards, so label skew does not
affect the balance. A tile pairs one group with one shard; a single task scores it using packed products and keeps only
its top k rows, which are then merged per anchor. The first pass finds positives among rows with the anchor's label.
Their scores define the score bands in which the second pass searches for negatives.

The candidates are replicated for every group. Groups are therefore processed in batches (waves), and a wave's replicas
are freed once its small result is materialized. Disk usage scales with the candidates, not the number of anchors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from ratelock.llm.integer_vectors import to_matrix, quantise_vectors
from ratelock.llm.packed_products import PackedCandidates
from ratelock.operators.skew import get_shuffle_partitions
from ratelock.operators.timeline import earliest
from ratelock.sources.files import materialize

# Small tables are still split into one shard per task, subject to this minimum shard size.
_MIN_SHARD_ROWS = 2048

# Maximum number of scores a task holds in memory at once.
_MAX_SCORES = 2**20

_POSITIVE_COLUMNS = ("anchor_id", "positive_id", "positive_score")
_NEGATIVE_COLUMNS = (*_POSITIVE_COLUMNS, "negative_id", "negative_score")


class _TileSide(NamedTuple):
    """The anchors or candidates of a tile. Labels are integer-encoded per tile."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    def where(self, mask: np.ndarray) -> _TileSide:
        return _TileSide(*(column[mask] for column in self))


def _build_tile_sides(
    anchors: pa.Table, candidates: pa.Table
) -> tuple[_TileSide, _TileSide]:
    tables = (anchors, candidates)
    anchor_labels = pc.unique(anchors["label"])
    matrices = [to_matrix(table["vector"].combine_chunks()) for table in tables]
    n_dims = min(matrix.shape[1] for matrix in matrices)
    return tuple(
        _TileSide(
            table["id"].to_numpy(),
            pc.index_in(table["label"], anchor_labels).fill_null(-1).to_numpy(),
            matrix[:, :n_dims],
        )
        for table, matrix in zip(tables, matrices)
    )


def _score_rows(anchors: _TileSide, candidates: _TileSide) -> Iterator[np.ndarray]:
    """Yield each anchor's scores against all candidates."""
    packed = PackedCandidates(candidates.vectors, anchors.vectors)
    batch_size = max(_MAX_SCORES // len(candidates.ids), 1)
    for start in range(0, len(anchors.ids), batch_size):
        yield from packed.scores(anchors.vectors[start : start + batch_size])


def _top_k_indices(scores: np.ndarray, is_eligible: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the `k` highest eligible scores. Ties go to the lowest index."""
    indices = np.flatnonzero(is_eligible)
    if len(indices) > k:
        eligible_scores = scores[indices]
        indices = indices[eligible_scores >= np.partition(eligible_scores, -k)[-k]]
    return indices[np.argsort(-scores[indices], kind="stable")[:k]]


def _build_result_rows(
    key_values: list[int], ids: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    rows = np.empty((len(ids), len(key_values) + 2), np.int64)
    rows[:, :-2], rows[:, -2], rows[:, -1] = key_values, ids, scores
    return rows


def _top_k_per_group(df: DataFrame, k: int) -> DataFrame:
    """Return the top `k` rows per group with their `rank`. Columns must be the group keys, then an id and a score."""
    *key_cols, id_col, score_col = df.columns
    rank_window = Window.partitionBy(*key_cols).orderBy(desc(score_col), id_col)
    return df.withColumn("rank", row_number().over(rank_window)).where(col("rank") <= k)


@dataclass(frozen=True)
class NegativeMiner:
    """Configures and runs hard negative mining.

    Each component x is quantised to floor(`scale` * x), and a row's score is its inner product with the anchor.
    An anchor's positives are the top `n_positives` other rows with the same label. For each positive, the negatives are
    the top `n_negatives` rows with a different label that score between `band[0]` and `band[1]` times the positive's
    score, inclusive. The upper bound excludes rows that are more likely mislabelled than hard. A tile is limited to
    roughly `tile_anchors` by `tile_candidates` rows, which bounds task memory. A wave contains `wave_groups` anchor
    groups, which bounds the candidate replicas on disk. Neither tile size nor wave size affects the result.

    Score ties are broken by smaller id. A row is dropped if its id, label or vector is null, or a component is null or
    non-finite. Rows are deduplicated by id, keeping the first when ordered by label and vector. Shorter vectors,
    including empty ones, are treated as zero-padded. A positive with a negative score has an empty band. The output is
    empty if there are no rows or no anchors, and other columns are never read.
    """

    n_positives: int = 5
    n_negatives: int = 10
    band: tuple[float, float] = (0.3, 0.9)
    scale: int = 256
    id_col: str = "vec_id"
    label_col: str = "label"
    vector_col: str = "embedding"
    tile_anchors: int = 8192
    tile_candidates: int = 65_536
    wave_groups: int = 2

    def __post_init__(self) -> None:
        if (
            min(
                self.n_positives,
                self.n_negatives,
                self.tile_anchors,
                self.tile_candidates,
                self.wave_groups,
            )
            < 1
        ):
            raise ValueError(
                "Numbers of positives and negatives, and the sizes of tiles and waves, must be at least 1"
            )
        if self.band[0] > self.band[1]:
            raise ValueError(f"The band {self.band} ends before it starts")

    def mine(self, vectors: DataFrame, is_anchor: Column) -> DataFrame:
        """Mine triplets for the rows matching `is_anchor`, using all rows as candidates.

        Returns `anchor_id`, `positive_id`, `rank` (1-based), `negative_id`, `positive_score` and `negative_score`.
        """
        input_df = vectors.select(
            col(self.id_col).cast("long").alias("id"),
            col(self.label_col).cast("string").alias("label"),
            is_anchor.alias("is_anchor"),
            col(self.vector_col).alias("vector"),
        )
        quantised_df = quantise_vectors(
            input_df.dropna(subset=["id", "label"]), self.scale
        )
        deduplicated_df = materialize(
            earliest(quantised_df, ["id"], ["label", "vector"])
        )
        anchors = deduplicated_df.where("is_anchor").drop("is_anchor")
        candidates = deduplicated_df.drop("is_anchor")

        positives = (
            self._in_tiles(
                anchors,
                candidates,
                self._positives,
                _POSITIVE_COLUMNS,
                self.n_positives,
            )
            .groupBy(col("anchor_id").alias("id"))
            .agg(
                collect_list(array("positive_id", "positive_score")).alias("positives")
            )
        )
        anchors = materialize(anchors.join(positives, "id"))
        return self._in_tiles(
            anchors, candidates, self._negatives, _NEGATIVE_COLUMNS, self.n_negatives
        ).select(
            "anchor_id",
            "positive_id",
            "rank",
            "negative_id",
            "positive_score",
            "negative_score",
        )

    def _in_tiles(
        self,
        anchors: DataFrame,
        candidates: DataFrame,
        search: Callable[[pa.Table, pa.Table], Iterator[np.ndarray]],
        columns: tuple[str, ...],
        k: int,
    ) -> DataFrame:
        """Run `search` on every tile and merge the results with `_top_k_per_group`."""
        n_candidates = candidates.count()
        n_partitions = get_shuffle_partitions(candidates)
        n_groups = max(-(-anchors.count() // self.tile_anchors), 1)
        shards_for_parallelism = min(
            n_partitions // min(n_groups, self.wave_groups),
            n_candidates // _MIN_SHARD_ROWS,
        )
        n_shards = max(
            -(-n_candidates // self.tile_candidates), shards_for_parallelism, 1
        )
        grouped_df = anchors.withColumn(
            "group", pmod(xxhash64("id"), lit(n_groups)).cast("int")
        )
        sharded_df = candidates.withColumn(
            "shard", pmod(xxhash64("id"), lit(n_shards)).cast("int")
        )

        def replicate_to_tiles(df: DataFrame, replica_col: str, replica_ids: range):
            return (
                df.withColumn(
                    replica_col,
                    explode(sequence(lit(replica_ids[0]), lit(replica_ids[-1]))),
                )
                .withColumn("tile", col("group").cast("long") * n_shards + col("shard"))
                .withColumn("task", (col("tile") % n_partitions).cast("int"))
                .repartitionById(n_partitions, "task")
                .groupBy("task", "tile")
            )

        def search_tile(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
            results = (
                search(anchors, candidates.sort_by("id"))
                if anchors.num_rows and candidates.num_rows
                else ()
            )
            rows = np.concatenate([np.empty((0, len(columns)), np.int64), *results])
            return pa.table(dict(zip(columns, np.ascontiguousarray(rows.T))))

        def search_wave(wave: range) -> DataFrame:
            wave_df = grouped_df.where(col("group").between(wave[0], wave[-1]))
            tiles = replicate_to_tiles(wave_df, "shard", range(n_shards)).cogroup(
                replicate_to_tiles(sharded_df, "group", wave)
            )
            return _top_k_per_group(
                tiles.applyInArrow(
                    search_tile, ", ".join(f"{name} long" for name in columns)
                ),
                k,
            )

        *earlier_waves, last_wave = (
            range(n_groups)[i:][: self.wave_groups]
            for i in range(0, n_groups, self.wave_groups)
        )
        return reduce(
            DataFrame.union,
            [materialize(search_wave(wave)) for wave in earlier_waves],
            search_wave(last_wave),
        )

    def _positives(
        self, anchor_table: pa.Table, candidate_table: pa.Table
    ) -> Iterator[np.ndarray]:
        sides = _build_tile_sides(anchor_table, candidate_table)
        for label in np.intersect1d(*(side.labels for side in sides)):
            anchors, candidates = (side.where(side.labels == label) for side in sides)
            for anchor_id, scores in zip(anchors.ids, _score_rows(anchors, candidates)):
                top_indices = _top_k_indices(
                    scores, candidates.ids != anchor_id, self.n_positives
                )
                yield _build_result_rows(
                    [anchor_id], candidates.ids[top_indices], scores[top_indices]
                )

    def _negatives(
        self, anchor_table: pa.Table, candidate_table: pa.Table
    ) -> Iterator[np.ndarray]:
        anchors, candidates = _build_tile_sides(anchor_table, candidate_table)
        low, high = (Fraction(str(ratio)) for ratio in self.band)
        anchor_rows = zip(
            anchors.ids, anchors.labels, anchor_table["positives"].to_pylist()
        )
        for (anchor_id, label, positives), scores in zip(
            anchor_rows, _score_rows(anchors, candidates)
        ):
            bands = [
                (
                    -(-score * low.numerator // low.denominator),
                    score * high.numerator // high.denominator,
                )
                for _, score in positives
            ]
            eligible_indices = np.flatnonzero(
                (scores >= min(bands)[0]) & (candidates.labels != label)
            )
            ids = candidates.ids[eligible_indices]
            scores = scores[eligible_indices]
            for positive, (min_score, max_score) in zip(positives, bands):
                top_indices = _top_k_indices(
                    scores,
                    (scores >= min_score) & (scores <= max_score),
                    self.n_negatives,
                )
                yield _build_result_rows(
                    [anchor_id, *positive], ids[top_indices], scores[top_indices]
                )
