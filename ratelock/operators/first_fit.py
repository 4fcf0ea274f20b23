"""First-fit bin packing: assign each item, in order and without splitting, to the first bin with enough capacity.

Prefix sums assign the leading items that fit in a group's first bin, which is usually nearly all of them. From the
first overflow onward, each assignment depends on the previous ones. Only those items are processed sequentially, as
a sorted stream in which a task's only state is the remaining capacity of one group's bins.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    isnull,
    lit,
    row_number,
    when,
)

from ratelock.functions.money import usd
from ratelock.session import add_package_to_worker_path
from ratelock.sources.files import materialize


def _assign_bins(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Assign a `bin` to each item. Each group's bin rows must precede its item rows and start at rank 1."""
    capacities = {}
    for batch in batches:
        assignments = []
        for rank, bin_name, capacity, size in zip(
            *batch.select(["bin_rank", "bin", "room", "need"]).to_pydict().values()
        ):
            if rank == 1:
                capacities = {}
            if rank is not None:
                capacities[bin_name] = capacity
            elif (
                bin_name := next(
                    (
                        bin_name
                        for bin_name, capacity in capacities.items()
                        if size <= capacity
                    ),
                    None,
                )
            ) is not None:
                capacities[bin_name] -= size
            assignments.append(bin_name)
        yield batch.set_column(
            batch.schema.get_field_index("bin"),
            "bin",
            pa.array(assignments, batch["bin"].type),
        )


def remaining_capacity(
    bins: DataFrame, assigned: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Return the bins with `room` reduced by the total `need` of their assigned items."""
    used = assigned.groupBy(*group_columns, "bin").agg(F.sum("need").alias("used"))
    remaining = usd(col("room") - coalesce("used", lit(0)))
    return (
        bins.join(used, [*group_columns, "bin"], "left")
        .withColumn("room", remaining)
        .select(*bins.columns)
    )


def first_fit(
    items: DataFrame,
    bins: DataFrame,
    group_columns: Sequence[str],
    item_order: Sequence[str],
    bin_order: Sequence,
) -> DataFrame:
    """Assign each item the first `bin` in its group with enough capacity, or null if none. Exact fits are allowed.

    Items have a size (`need`); bins have a name (`bin`) and a capacity (`room`). Amounts are non-null, non-negative
    dollars. `item_order` must rank a group's items without ties, and `bin_order` ranks its bins. Items in a group
    with no bins are dropped.
    """
    ranked_bins = bins.select(
        *group_columns,
        "bin",
        "room",
        row_number()
        .over(Window.partitionBy(*group_columns).orderBy(*bin_order))
        .alias("bin_rank"),
    )
    running_window = (
        Window.partitionBy(*group_columns)
        .orderBy(*item_order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    first_pass = materialize(
        items.join(ranked_bins.where(col("bin_rank") == 1), list(group_columns)).select(
            *items.columns,
            when(F.sum("need").over(running_window) <= col("room"), col("bin")).alias(
                "bin"
            ),
        )
    )
    assigned = first_pass.where(col("bin").isNotNull())
    overflow = first_pass.where(isnull("bin"))
    candidate_bins = remaining_capacity(ranked_bins, assigned, group_columns).join(
        overflow.select(*group_columns).distinct(), list(group_columns)
    )
    sorted_rows = (
        candidate_bins.unionByName(overflow, allowMissingColumns=True)
        .repartition(*group_columns)
        .sortWithinPartitions(*group_columns, asc_nulls_last("bin_rank"), *item_order)
    )
    add_package_to_worker_path(items.sparkSession)
    second_pass = sorted_rows.mapInArrow(_assign_bins, sorted_rows.schema.toNullable())
    return assigned.union(
        second_pass.where(isnull("bin_rank")).select(*assigned.columns)
    )
