import random

from pyspark.sql.functions import col, count, lit, repeat, spark_partition_id, when

from ratelock.llm.components import find_component_roots
from ratelock.llm.groups import Groups
from ratelock.sources.literals import create_literal_table
from tests.support import physical_plan, setting


def test_with_summary_spreads_skewed_group_across_partitions(spark):
    df = spark.range(30_000).withColumn(
        "key", when(col("id") < 10_000, 0).otherwise(col("id"))
    )
    with setting(spark, "spark.sql.shuffle.partitions", "8"):
        with_size_df = Groups(["key"], within=["id"]).with_summary(
            df, count("*").alias("size")
        )
        partition_counts = (
            with_size_df.groupBy("size", spark_partition_id()).count().collect()
        )
    assert sum(row["count"] for row in partition_counts) == 30_000
    assert max(row["count"] for row in partition_counts if row.size == 10_000) < 3_000


def test_large_compressible_summary_is_not_broadcast(spark):
    df = spark.range(300)
    by_id = Groups(["id"], within=["id"])

    def get_join_plan(width: int) -> str:
        return physical_plan(
            by_id.attach(
                df, by_id.summarize(df, repeat(lit("x"), width).alias("filler"))
            )
        )

    assert "BroadcastHashJoin" in get_join_plan(10)
    assert "BroadcastHashJoin" not in get_join_plan(100_000)


def test_component_root_is_smallest_node_for_chain_and_star_graphs(spark):
    shuffled = random.Random(1).sample(range(100, 140), 40)
    edges = [
        *zip(range(-20, 20), range(-19, 21)),
        *zip(shuffled, shuffled[1:]),
        *[(999, n) for n in range(200, 400)],
    ]
    roots_df = find_component_roots(
        create_literal_table(spark, [*edges, (7, 7), (500, 500)], "a long, b long")
    )
    expected = dict.fromkeys(range(-19, 21), -20) | dict.fromkeys(range(101, 140), 100)
    assert sorted(roots_df.collect()) == sorted(
        (expected | dict.fromkeys([*range(201, 400), 999], 200)).items()
    )
