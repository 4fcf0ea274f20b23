import hashlib

import duckdb
import pytest
from pyspark.sql.functions import col, spark_partition_id

import corpus_pipeline
from ratelock.llm import queries
from ratelock.llm.bpe import Tokenizer
from ratelock.sources.files import materialize
from ratelock.sources.literals import create_literal_table
from tests.llm.made_up import make_documents_df, sorted_rows, make_junk_text, make_prose
from tests.support import InjectedFailure, assert_same_rows


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_dedup, queries.EXACT_DUPLICATES_SQL),
        (queries.substring_dedup, queries.REPEATED_SPANS_SQL),
        (queries.line_dedup, queries.REPEATED_LINES_SQL),
        (queries.centroid_clustering, queries.CENTROID_CLUSTERS_SQL),
        (queries.url_filter, queries.URL_VERDICTS_SQL),
    ],
    ids=["exact", "substring", "line", "clusters", "url"],
)
def test_query_matches_sql(spark, sample_data, query, sql):
    folder = sample_data / "sf0.01"
    with duckdb.connect() as db:
        for name in ("documents", "embeddings", "pages"):
            db.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        assert_same_rows(query(spark, str(folder)), db.sql(sql).to_arrow_table())


def write_corpus(spark, folder, rows: list[tuple], labels: list[tuple]) -> str:
    make_documents_df(spark, rows, ", source string, lang string").write.parquet(
        f"{folder}/documents.parquet"
    )
    create_literal_table(spark, labels, "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


def test_pipeline_stages_end_to_end(spark, tmp_path):
    long_text = make_prose("long", 20_000)
    valid_rows = [(n, make_prose(n), "hot" if n % 4 else None, None) for n in range(78)]
    valid_rows += [
        (78, long_text, "hot", "en"),
        (None, make_prose("no id"), "hot", "en"),
    ]
    rejected_rows = [(n, make_junk_text(n), "hot", "en") for n in range(100, 124)] + [
        (124, None, None, None),
        (125, "", "hot", "en"),
    ]
    duplicates = [valid_rows[0], (200, *valid_rows[1][1:])]
    near_duplicate = (201, long_text + " and more", "hot", "en")
    labels = [(n, 1) for n in range(60)] + [(n, 0) for n in range(100, 120)]
    folder = write_corpus(
        spark,
        tmp_path,
        [*valid_rows, *rejected_rows, *duplicates, near_duplicate],
        labels,
    )

    docs_df = input_df = queries.table(spark, folder, "documents")
    row_counts = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = materialize(stage(spark, docs_df, folder))
        row_counts.append(docs_df.count())
    assert row_counts == [83, 81, 80, 80, 80]
    decoded = docs_df.select(
        "doc_id", Tokenizer.load(spark).decode("token_ids").cast("string")
    ).collect()
    assert set(map(tuple, decoded)) == {row[:2] for row in valid_rows}


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_classifier", [4, 4, 5, None]),
        ("exact_dedup", [3, 4, 5, None]),
        ("simhash_dedup", [1, 4, 5, None]),
        ("source_mix", [1, 2, 3, 4, 4, 5, None]),
        ("bpe_encoding", [1, 2, 3, 4, 4, 5, None]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path, name, kept):
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (4, make_prose(4)),
        (4, make_prose(4)),
        (5, make_prose(5, 50_000)),
        (None, make_prose(6)),
    ]
    folder = write_corpus(spark, tmp_path, [(*row, None, None) for row in rows], [])
    output_df = dict(corpus_pipeline.STAGES)[name](
        spark, queries.table(spark, folder, "documents"), folder
    )
    assert sorted_rows(output_df.select("doc_id")) == sorted_rows(
        (doc_id,) for doc_id in kept
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).isEmpty()


def test_failed_build_resumes_and_ignores_partial_output(
    spark, tmp_path, monkeypatch, capsys
):
    folder = write_corpus(
        spark, tmp_path, [(n, "text", "web", "en") for n in range(4)], []
    )
    output_dir = tmp_path / "out"
    input_counts = []

    def drop_last_row(spark, docs_df, folder):
        input_counts.append(docs_df.count())
        if len(input_counts) == 2:
            raise InjectedFailure
        return docs_df.where(col("doc_id") < input_counts[-1] - 1)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", drop_last_row), ("second", drop_last_row)]
    )
    with pytest.raises(InjectedFailure):
        corpus_pipeline.build(spark, folder, str(output_dir))
    (output_dir / "second/attempt-0/rows").mkdir(parents=True)
    corpus_pipeline.main([folder, str(output_dir)])
    assert input_counts == [4, 3, 3]
    assert [line.split("\t")[:2] for line in capsys.readouterr().out.splitlines()] == [
        ["first", "3"],
        ["second", "2"],
    ]


def test_only_small_single_file_table_is_repartitioned(spark):
    single_file_df, multi_file_df = (
        materialize(spark.range(90, numPartitions=n_files)) for n_files in (1, 2)
    )
    partition_counts_df = (
        queries.repartition_if_small(single_file_df)
        .groupBy(spark_partition_id())
        .count()
    )
    assert [row["count"] for row in partition_counts_df.collect()] == [30, 30, 30]
    assert queries.repartition_if_small(multi_file_df) is multi_file_df


@pytest.mark.parametrize(
    "sizes",
    [{"a": 42, "b": 42, None: 42}, {"a": 144, "b": 16, None: 1}],
    ids=["even", "stray"],
)
def test_mix_includes_all_documents_regardless_of_source_size(spark, tmp_path, sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    folder = write_corpus(
        spark,
        tmp_path,
        [(n, "text", source, "en") for n, source in enumerate(sources)],
        [],
    )
    mixed_df = corpus_pipeline.mix_sources(
        spark, queries.table(spark, folder, "documents"), folder
    )
    for df in (mixed_df, queries.source_mix(spark, folder).where("kept")):
        assert dict(df.groupBy("source").count().collect()) == sizes


def test_encode_stage_keeps_offsets_and_round_trips_text(spark):
    texts = [make_prose(0), "", "naïve 東京\n"]
    rows = sorted(
        corpus_pipeline.encode(
            spark, make_documents_df(spark, list(enumerate(texts))), ""
        ).collect()
    )
    assert [row.decoded_sha256 for row in rows] == [
        hashlib.sha256(text.encode()).hexdigest() for text in texts
    ]
    assert all(
        len(row.token_offsets) == len(row.token_ids) == row.n_tokens for row in rows
    )
