"""File pruning with key filters: a correction reads only the files that may contain its keys."""

from datetime import date, timedelta

import pyarrow.parquet as pq
from pyspark.sql.functions import col
from ratelock.mart import tables
from ratelock.mart.key_filters import KeyFilters
from ratelock.mart.store import Table
from ratelock.sources.literals import create_literal_table
from tests.made_up import draw
from tests.support import make_unreadable

DAYS = [date(2026, 6, 1) + timedelta(days=n) for n in range(10)]


def find_files_without_keys(files: set, *keys: str) -> set:
    """Return the files that contain none of the given keys."""
    contents_by_path = {
        path: str(pq.ParquetFile(path).read().to_pydict()) for path in files
    }
    return {
        path
        for path, contents in contents_by_path.items()
        if not any(repr(key) in contents for key in keys)
    }


def test_lookup_prunes_files_without_false_negatives(spark, filtered_mart, tmp_path):
    path = str(tmp_path / "the rows")
    df = spark.range(40_000).select(
        col("id").cast("string").alias("key"), (col("id") % 20).alias("part")
    )
    df.where("part > 0 OR key < 100").repartition("part").write.partitionBy(
        "part"
    ).parquet(path)
    filters = KeyFilters(filtered_mart, "test", path, ["key"])
    filters.update(spark.read.parquet(path))
    create_literal_table(spark, [("later", 99)], "key string, part int").write.parquet(
        path, "append", "part"
    )

    def get_scanned_partitions(keys) -> set[int]:
        keys_df = create_literal_table(
            spark, [(str(key),) for key in keys], "key string"
        )
        return {
            row.part
            for row in filters.narrow(
                spark.read.parquet(path), keys_df, "key"
            ).collect()
        }

    assert get_scanned_partitions([40, 23, 39_983, 7]) == {0, 3, 7, 99}
    assert get_scanned_partitions(range(40_000, 42_000)) == {99}
    assert get_scanned_partitions(range(5, 40_000, 20)) == {5, 99}
    assert get_scanned_partitions([]) == set()


def test_upsert_removes_filters_for_replaced_files(spark, filtered_mart):
    table = filtered_mart.table(
        Table("star", "keyed", "id string, n int", key=("id",), lookups=("id",))
    )
    for n in range(3):
        table.upsert(create_literal_table(spark, [("a", n)], "id string, n int"))
    assert table.read().collect() == [("a", 2)]
    assert spark.table(f"{filtered_mart.name}_raw.key_filters_of_keyed").count() == 1
