"""Mix sources to target weights using proportionate-fair (Pfair) interleaving.

Each source is shuffled and split into blocks. `pfair` assigns every block a slot less than one block from the ideal
position for its source's weight. Tasks compute slot ranges independently, then each row looks up its block's slot.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from fractions import Fraction
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    first,
    floor,
    greatest,
    inline_outer,
    isnull,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from ratelock.llm.batches import Batches, map_partitions
from ratelock.llm.documents import deterministic_uniform
from ratelock.llm.pfair import PfairScheduler, SlotAssignment
from ratelock.operators.skew import get_shuffle_partitions
from ratelock.sources.files import materialize
from ratelock.sources.literals import create_literal_table

logger = logging.getLogger(__name__)

MAX_SOURCES = 10_000

# Number of slots per output batch, and the minimum size of a task's slot range.
_BATCH_SLOTS = 10_000

_BUCKET_KEY = ["source_key", "bucket"]
_SLOT_ASSIGNMENT_SCHEMA = "source string, block long, slot long, release long, deadline long, phase int, target_weight double"

Source = str | None


def compute_balanced_weights(
    capacity: Mapping[Source, int], total: int
) -> dict[Source, Fraction]:
    """Allocate `total` blocks across sources as evenly as their capacities allow. Small sources are used in full."""
    quotas, remaining = {}, Fraction(total)
    for n_allocated, source in enumerate(sorted(capacity, key=capacity.get)):
        quotas[source] = min(
            Fraction(capacity[source]), remaining / (len(capacity) - n_allocated)
        )
        remaining -= quotas[source]
    return quotas


def _to_integer_weights(
    weights: Mapping[Source, float | Fraction],
) -> dict[Source, int]:
    """Scale the weights to the smallest integers with exactly the same proportions."""
    exact_weights = {
        source: Fraction(str(weight)) for source, weight in weights.items() if weight
    }
    if any(weight < 0 for weight in exact_weights.values()):
        raise ValueError("Weights cannot be negative")
    if not exact_weights:
        return {}
    total = sum(exact_weights.values())
    period = math.lcm(
        *((weight / total).denominator for weight in exact_weights.values())
    )
    sorted_sources = sorted(exact_weights, key=lambda source: (source is None, source))
    return {
        source: int(exact_weights[source] / total * period) for source in sorted_sources
    }


def _source_key(column: str) -> Column:
    """Wrap the source column in a struct to make a null-safe join key."""
    return struct(col(column).cast("string").alias("source")).alias("source_key")


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


@dataclass(frozen=True)
class _MixSchedule:
    """Per-epoch block counts by source, the scheduler (`order`) for the `weighted` sources, and the slot count."""

    blocks: dict[Source, int]
    weighted: list[Source]
    order: PfairScheduler
    n_slots: int

    def sources(self, spark: SparkSession) -> DataFrame:
        block_counts = create_literal_table(
            spark, list(self.blocks.items()), "source string, n_blocks long"
        )
        return block_counts.select(_source_key("source"), "n_blocks")

    def turns(self, spark: SparkSession, width: int) -> DataFrame:
        range_size = max(_BATCH_SLOTS, -(-self.n_slots // width))

        def assign_slots(batches: Batches) -> Iterator[dict]:
            for start in (
                start for batch in batches for start in batch["id"].to_pylist()
            ):
                assignments = self.order.turns(
                    start, min(start + range_size, self.n_slots)
                )
                while chunk := list(islice(assignments, _BATCH_SLOTS)):
                    yield dict(zip(SlotAssignment._fields, zip(*chunk))) | {
                        "source": [self.weighted[a.source] for a in chunk]
                    }

        assignments_df = map_partitions(
            spark.range(0, self.n_slots, range_size, self.n_slots // range_size + 1),
            assign_slots,
            _SLOT_ASSIGNMENT_SCHEMA,
        )
        return assignments_df.select(_source_key("source"), *assignments_df.columns[1:])


@dataclass(frozen=True)
class Mixer:
    """Interleave rows from multiple sources according to target weights.

    `weights` is a mapping by source or a function of a source's block count. Weights need not sum to 1 and are never
    rounded. Sources without a weight are excluded, and weights for absent sources are ignored. When a source completes
    `epochs` passes over its rows, a phase ends and the remaining sources continue at their relative weights until
    every row is scheduled. To stop earlier, set `max_phases` (1 maintains the target weights throughout) or `budget`,
    a multiple of the corpus's block count. Without `weights`, the budget defaults to 1 and is split across sources as
    evenly as `epochs` allows.

    A block holds `block_size` rows or, if `size_col` is set, that many size units, such as tokens. In that case a row
    belongs to the block in which it starts, and a null or non-positive size counts as 1. A source's last block may be
    partial. More than `MAX_SOURCES` sources raises a ValueError.

    Null is a valid source, keyed as None in `weights`. Deadline ties are broken by source name, nulls last. Rows are
    shuffled by a hash of their id, or of their content if the id is null. The content hash also breaks ties between
    rows with the same id. Duplicate rows are scheduled separately. Null, empty and long texts and columns of any name
    pass through unchanged, and empty input produces empty output.
    """

    weights: Mapping[Source, float] | Callable[[int], float] | None = None
    budget: float | None = None
    epochs: int = 1
    block_size: int = 4
    seed: int = 0
    id_col: str = "doc_id"
    source_col: str = "source"
    size_col: str | None = None
    max_phases: int | None = None

    def __post_init__(self) -> None:
        counts = (
            self.epochs,
            self.block_size,
            1 if self.max_phases is None else self.max_phases,
        )
        if (self.budget or 0) < 0 or min(counts) < 1:
            raise ValueError(
                "A mix needs a budget of at least 0, and epochs, phases and a block size of at least 1"
            )

    def schedule(self, docs: DataFrame) -> DataFrame:
        """Return each row's schedule: `doc_id`, `source`, `kept`, `position`, `slot`, `block`, `release`, `deadline`,
        `epoch`, `phase` (zero-based) and its source's `target_weight` in that phase.

        The mix consists of the `kept` rows ordered by `position`. An unused row appears once, with its block but no
        slot assignment. A reused row appears once per epoch.
        """
        scheduled_rows, _ = self._placed(docs)
        columns = (
            "kept",
            "position",
            "slot",
            "block",
            "release",
            "deadline",
            "epoch",
            "phase",
            "target_weight",
        )
        return scheduled_rows.select("doc_id", "source_key.source", *columns)

    def mix(self, docs: DataFrame) -> DataFrame:
        """Return the mixed rows with their original columns, globally ordered across partitions."""
        scheduled_rows, schedule = self._placed(docs)
        n_partitions = get_shuffle_partitions(docs)
        partition_id = _integer_divide(
            col("slot") * n_partitions, max(schedule.n_slots, 1)
        ).cast("int")
        selected_rows = scheduled_rows.where("kept").select(
            "row", "position", partition_id.alias("part")
        )
        return (
            selected_rows.repartitionById(n_partitions, "part")
            .sortWithinPartitions("position")
            .select("row.*")
        )

    def _weight(self, source: Source, n_blocks: int) -> float:
        return (
            self.weights(n_blocks)
            if callable(self.weights)
            else self.weights.get(source, 0)
        )

    def _timetable(self, buckets: DataFrame) -> _MixSchedule:
        sizes = (
            buckets.groupBy("source_key.source")
            .agg(F.sum("bucket_size"))
            .take(MAX_SOURCES + 1)
        )
        if len(sizes) > MAX_SOURCES:
            raise ValueError(
                f"More than {MAX_SOURCES} sources; mix by a coarser column"
            )
        block_counts = {source: -(-size // self.block_size) for source, size in sizes}
        capacity = {
            source: self.epochs * count for source, count in block_counts.items()
        }
        default_budget = 1 if self.weights is None else self.epochs
        target_slots = math.ceil(
            min(default_budget if self.budget is None else self.budget, self.epochs)
            * sum(block_counts.values())
        )
        if self.weights is None:
            weights = _to_integer_weights(
                compute_balanced_weights(capacity, target_slots)
            )
        else:
            weights = _to_integer_weights(
                {
                    source: self._weight(source, count)
                    for source, count in block_counts.items()
                }
            )
        if excluded_sources := [
            source for source in block_counts if source not in weights
        ]:
            logger.warning(
                "Sources without a weight get no place: %s", excluded_sources
            )
        scheduler = PfairScheduler(
            list(weights.values()), [capacity[source] for source in weights]
        )
        return _MixSchedule(
            block_counts,
            list(weights),
            scheduler,
            min(target_slots, scheduler.end_of_phases(self.max_phases)),
        )

    def _placed(self, docs: DataFrame) -> tuple[DataFrame, _MixSchedule]:
        size = greatest(col(self.size_col), lit(1)) if self.size_col else lit(1)
        rand_by_id, rand_by_content = (
            deterministic_uniform(self.seed, key) for key in ("doc_id", "content")
        )
        rows = (
            docs.select(
                struct("*").alias("row"),
                col(self.id_col).alias("doc_id"),
                _source_key(self.source_col),
                size.cast("long").alias("size"),
            )
            .withColumn("content", xxhash64(col("row").cast("string")))
            .withColumn(
                "draw", when(isnull("doc_id"), rand_by_content).otherwise(rand_by_id)
            )
            .withColumn("bucket", floor(col("draw") * 4 * get_shuffle_partitions(docs)))
        )

        # Compute each source's running total per bucket, so that a large source is spread across all tasks.
        buckets = materialize(
            rows.groupBy(*_BUCKET_KEY).agg(F.sum("size").alias("bucket_size"))
        )
        schedule = self._timetable(buckets)
        cumulative_window = Window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        bucket_end = F.sum("bucket_size").over(
            cumulative_window.partitionBy("source_key").orderBy("bucket")
        )
        row_end = F.sum("size").over(
            cumulative_window.partitionBy(*_BUCKET_KEY).orderBy("draw", "content")
        )
        bucket_offsets = buckets.withColumn(
            "bucket_start", bucket_end - col("bucket_size")
        )

        # Union the slot assignments with the rows to avoid the extra shuffle of a join on the block.
        scheduled_rows = (
            rows.unionByName(
                self._turns_by_bucket(bucket_offsets, schedule),
                allowMissingColumns=True,
            )
            .join(bucket_offsets, _BUCKET_KEY)
            .withColumn("start", col("bucket_start") + row_end - col("size"))
            .withColumn(
                "own_block",
                coalesce("own_block", _integer_divide(col("start"), self.block_size)),
            )
            .withColumn(
                "turns",
                first("turns", ignorenulls=True).over(
                    Window.partitionBy(*_BUCKET_KEY, "own_block")
                ),
            )
            .where(col("size").isNotNull())
            .select("*", inline_outer("turns"))
            .withColumn(
                "position",
                col("slot") * self.block_size + col("start") % self.block_size,
            )
            .withColumns(
                {
                    "kept": col("slot").isNotNull(),
                    "block": coalesce("block", "own_block"),
                }
            )
        )
        return scheduled_rows, schedule

    def _turns_by_bucket(
        self, bucket_offsets: DataFrame, schedule: _MixSchedule
    ) -> DataFrame:
        """Return the slot assignments (`turns`) for each bucket and overlapping `own_block`, at most one per epoch."""
        spark = bucket_offsets.sparkSession
        block = col("block")
        n_blocks = col("n_blocks")
        assignments = schedule.turns(spark, get_shuffle_partitions(bucket_offsets))
        assignment = struct(
            *assignments.columns[1:],
            _integer_divide(block, n_blocks).cast("int").alias("epoch"),
        )
        bounds = (col("bucket_start"), col("bucket_start") + col("bucket_size") - 1)
        overlapping_block = explode(
            sequence(*[_integer_divide(bound, self.block_size) for bound in bounds])
        ).alias("own_block")
        # The broadcast is bounded by MAX_SOURCES.
        return (
            assignments.join(broadcast(schedule.sources(spark)), "source_key")
            .groupBy("source_key", (block % n_blocks).alias("own_block"))
            .agg(collect_list(assignment).alias("turns"))
            .join(
                bucket_offsets.select(*_BUCKET_KEY, overlapping_block).hint("merge"),
                ["source_key", "own_block"],
            )
        )
