import random
from collections import defaultdict
from hashlib import sha256

from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, when

from ratelock.llm import exact_dedup
from ratelock.llm.documents import filter_by_identity, select_texts
from ratelock.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from ratelock.sources.files import materialize
from tests.llm.made_up import make_documents_df, sorted_rows
from tests.support import physical_plan, setting

LONG_TEXT = "word " * 200_000
EDGE_CASE_ROWS = [
    (1, "a b"),
    (2, "a \t\n\x0b\x0c\rb"),
    (3, "a \t\n\x0b\x0c\rb"),
    (4, "A b"),
    (5, "a\xa0b"),
    (6, None),
    (7, ""),
    (8, " "),
    (9, "twice"),
    (9, "twice"),
    (None, "twice"),
    (None, "alone"),
    (10, LONG_TEXT + "x"),
    (11, LONG_TEXT + "y"),
    (12, LONG_TEXT + "x"),
]


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    actual = find_exact_duplicates(
        make_documents_df(spark, EDGE_CASE_ROWS), prefer_longest=True
    )
    assert sorted_rows(
        actual.select("doc_id", "keep_id", "group_size", "kept")
    ) == sorted_rows(
        [
            (1, 2, 3, False),
            (2, 2, 3, True),
            (3, 2, 3, False),
            (4, 4, 1, True),
            (5, 5, 1, True),
            (6, 8, 3, False),
            (7, 8, 3, False),
            (8, 8, 3, True),
            (9, 9, 3, True),
            (9, 9, 3, False),
            (None, 9, 3, False),
            (None, None, 1, True),
            (10, 10, 2, True),
            (11, 11, 1, True),
            (12, 10, 2, False),
        ]
    )
    assert actual.where("doc_id = 3").first().text_sha256 == sha256(b"ab").hexdigest()


def test_dedup_keeps_one_row_per_group_with_all_columns(spark):
    docs = make_documents_df(spark, EDGE_CASE_ROWS)
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted_rows(deduplicated.select("doc_id")) == sorted_rows(
        (n,) for n in (1, 4, 5, 6, 9, None, 10, 11)
    )


def test_skewed_group_is_range_partitioned_on_jvm_and_merged(spark, monkeypatch):
    materialized_dfs = []
    original = exact_dedup.materialize
    monkeypatch.setattr(
        exact_dedup,
        "materialize",
        lambda df: materialized_dfs.append(df) or original(df),
    )
    suffix = when(col("id") % 3 > 0, col("id")).otherwise(0).cast("string")
    docs = spark.range(9_000).select(
        col("id").alias("doc_id"), concat(lit("x" * 500), suffix).alias("text")
    )
    with setting(spark, "spark.sql.shuffle.partitions", "12"):
        actual = (
            find_exact_duplicates(docs)
            .groupBy("group_size", "kept")
            .agg(count("*"), F.min("keep_id"))
        )
        assert sorted(actual.collect()) == [
            (1, True, 6_000, 1),
            (3_000, False, 2_999, 0),
            (3_000, True, 1, 0),
        ]
    (sorted_runs,) = materialized_dfs
    assert (
        max(row["count"] for row in sorted_runs.groupBy("range_no").count().collect())
        < 1_500
    )
    plan = physical_plan(sorted_runs).partition("\n\n")[0]
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan


def test_duplicate_groups_match_python_reference(spark):
    rng = random.Random(2)
    rows = [
        (
            n,
            "x" * 100 * (n % 2)
            + "".join(rng.choices("aé \n\xa0", k=rng.randint(0, 6))),
        )
        for n in range(3_000)
    ]
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text.replace(" ", "").replace("\n", "")].append((-len(text), doc_id))
    expected = [
        (
            doc_id,
            min(group)[1],
            len(group),
            doc_id == min(group)[1],
            sha256(content.encode()).hexdigest(),
        )
        for content, group in groups.items()
        for _, doc_id in group
    ]
    actual = find_exact_duplicates(make_documents_df(spark, rows), prefer_longest=True)
    assert sorted_rows(actual.drop("version")) == sorted_rows(expected)


def test_filter_by_identity_shuffles_texts_once(spark):
    docs = materialize(make_documents_df(spark, EDGE_CASE_ROWS))
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        filtered = filter_by_identity(
            docs,
            materialize(select_texts(docs, "doc_id", "text")),
            "doc_id",
            "text",
            once=True,
        )
        assert physical_plan(filtered).partition("\n\n")[0].count("Exchange") == 2


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(make_documents_df(spark, [])).isEmpty()
