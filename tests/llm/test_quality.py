import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit

from ratelock.llm.quality import (
    DocumentModel,
    drop_low_quality,
    fit_document_model,
    quality_scores,
    extract_url_levels,
)
from ratelock.llm.queries import document_site_columns, table
from ratelock.sources.literals import create_literal_table
from tests.llm.made_up import make_documents_df, sorted_rows, make_junk_text, make_prose
from tests.support import index_rows_by_key


def null_site_columns() -> dict:
    return {"host": lit(None), "path": lit(None)}


def make_labels_df(spark, rows: list[tuple]):
    return create_literal_table(spark, rows, "doc_id long, quality int")


def test_held_out_accuracy(spark, sample_data):
    docs_df, labels_df = (
        table(spark, str(sample_data / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    scores_df = quality_scores(
        docs_df, labels_df.where("doc_id % 2 = 0"), **document_site_columns()
    ).select("doc_id", "kept")
    held_out_df = scores_df.join(labels_df.where("doc_id % 2 = 1"), "doc_id")
    pass_rate_by_label = dict(
        held_out_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rate_by_label[1] > 0.995 and pass_rate_by_label[0] < 0.02


def test_rejects_gibberish_unseen_in_training(spark, sample_data):
    docs_df, labels_df = (
        table(spark, str(sample_data / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    good_rows = (
        docs_df.join(labels_df.where("quality = 1"), "doc_id")
        .where("n_chars > 100")
        .orderBy("doc_id")
        .take(300)
    )
    rng = random.Random(0)
    # Synthetic gibberish: good documents with each lowercase letter replaced by a random consonant.
    gibberish = [
        re.sub("[a-z]", lambda _: rng.choice("bcdfghjklmnpqrstvwxz"), row.text)
        for row in good_rows
    ]
    crawl_df = make_documents_df(
        spark, list(enumerate([row.text for row in good_rows] + gibberish))
    )
    filtered_df = drop_low_quality(
        crawl_df, model=fit_document_model(docs_df, labels_df), **null_site_columns()
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(300))


def test_priors_and_posteriors_match_numpy_reference(spark):
    rng = np.random.default_rng(4)
    hosts = rng.integers(6, size=600)
    paths = rng.integers(3, size=600)
    labels = (rng.random(600) < 0.15 + 0.1 * hosts + 0.15 * paths).astype(int)
    docs_df = make_documents_df(
        spark,
        [(n, make_prose(1), int(hosts[n]), int(paths[n])) for n in range(600)],
        ", h int, p int",
    )
    scores_df = quality_scores(
        docs_df,
        make_labels_df(spark, list(enumerate(labels.tolist()))),
        host=col("h"),
        path=col("p"),
    )
    actual = scores_df.orderBy("doc_id").toPandas()

    base_rate = (labels.sum() + 1) / 602
    prior = base_rate
    same_parent = np.ones((600, 600), bool)
    noise_var = base_rate * (1 - base_rate)
    for prior_col, group_ids in (
        ("host_prior", hosts),
        ("path_prior", 3 * hosts + paths),
    ):
        same_group = group_ids[:, None] == group_ids
        size = same_group.sum(axis=1)
        parent_size = same_parent.sum(axis=1)
        ss_between = (
            (same_group @ labels / size - same_parent @ labels / parent_size) ** 2
        ).sum()
        between_var = (ss_between - (1 / size - 1 / parent_size).sum() * noise_var) / (
            1 - size / parent_size
        ).sum()
        strength = noise_var / between_var - 1
        prior = (same_group @ labels - labels + strength * prior) / (
            size - 1 + strength
        )
        same_parent = same_group
        assert actual[prior_col].to_numpy() == pytest.approx(prior)
    odds = (
        actual["text_quality"]
        / (1 - actual["text_quality"])
        * prior
        / (1 - prior)
        * (1 - base_rate)
        / base_rate
    )
    assert actual["quality"].to_numpy() == pytest.approx((odds / (1 + odds)).to_numpy())


def test_site_priors_separate_identical_texts_with_shrinkage_for_sparse_sites(
    spark, either_join
):
    # (site, good label count, bad label count). All documents share one text, so only the site distinguishes them.
    sites = [
        ("good.test/a", 38, 2),
        ("good.test/b", 36, 4),
        ("good.test/spam", 4, 36),
        ("good.test/new", 0, 0),
    ]
    sites += [
        ("bad.test/a", 2, 38),
        ("bad.test/b", 4, 36),
        ("bad.test/new", 0, 0),
        ("sparse.test/a", 0, 1),
    ]
    rows, labels = [], []
    for site, n_good, n_bad in sites:
        for label in [1] * n_good + [0] * n_bad:
            labels.append((len(rows), label))
            rows.append((len(rows), make_prose(1), f"https://{site}/page"))
    rows += [
        (-1, make_prose(1), f"http://{site.title()[:4]}{site[4:]}/unlabelled?x=1")
        for site, _, _ in sites
    ]
    scores_df = quality_scores(
        make_documents_df(spark, rows, ", url string"),
        make_labels_df(spark, labels),
        **extract_url_levels("url"),
    )
    by_site = {
        f"{host}/{path}": row
        for (host, path), row in index_rows_by_key(
            scores_df.where("doc_id < 0"), "host", "path"
        ).items()
    }

    assert {site for site, row in by_site.items() if row.kept} == {
        "good.test/a",
        "good.test/b",
        "good.test/new",
    }
    assert (
        by_site["bad.test/b"].quality
        < by_site["sparse.test/a"].quality
        < by_site["sparse.test/a"].text_quality
    )
    assert by_site["bad.test/new"].path_prior == pytest.approx(
        by_site["bad.test/new"].host_prior
    )


def test_handles_edge_case_rows_and_labels(spark):
    rows = [
        (n, make_junk_text(n // 3) if n % 3 == 0 else make_prose(n)) for n in range(120)
    ]
    labels = [(n, int(n % 3 > 0)) for n in range(120)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (9_999, 1),
    ]
    good_rows = [
        (201, make_prose("long", 100_000)),
        (202, make_prose("twice")),
        (202, make_prose("twice")),
        (None, make_prose("no id")),
    ]
    docs_df = make_documents_df(
        spark,
        [*rows, *good_rows, (203, None), (204, " "), (None, make_junk_text(1_001))],
    )
    filtered_df = drop_low_quality(
        docs_df,
        make_labels_df(spark, labels),
        max_training_rows=100,
        **null_site_columns(),
    )
    assert filtered_df.columns == docs_df.columns
    assert sorted_rows(filtered_df.select("doc_id", "text")) == sorted_rows(
        [row for row in rows if row[0] % 3] + good_rows
    )


def test_saved_model_filters_unlabelled_crawl(spark, tmp_path):
    train_df = make_documents_df(
        spark,
        [(n, make_prose(n) if n % 3 else make_junk_text(n // 3)) for n in range(120)],
    )
    model = fit_document_model(
        train_df, make_labels_df(spark, [(n, int(n % 3 > 0)) for n in range(120)])
    )
    model.save(spark, path := str(tmp_path / "model.json"))
    assert DocumentModel.load(spark, path) == model

    crawl_df = make_documents_df(
        spark,
        [
            (n, make_junk_text(500 + n) if n < 8 else make_prose(500 + n))
            for n in range(20)
        ],
    )
    filtered_df = drop_low_quality(crawl_df, model=model, **null_site_columns())
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(8, 20))
    with pytest.raises(ValueError, match="labels or a fitted model"):
        drop_low_quality(crawl_df, **null_site_columns())


def test_empty_labels_keep_all_documents_with_neutral_score(spark):
    scores_df = quality_scores(
        make_documents_df(spark, [(1, make_prose(1)), (2, make_junk_text(2))]),
        make_labels_df(spark, []),
        **null_site_columns(),
    )
    assert scores_df.select("kept", "quality").collect() == [(True, 0.5)] * 2


def test_empty_input_returns_no_rows(spark):
    assert quality_scores(
        make_documents_df(spark, []), make_labels_df(spark, []), **null_site_columns()
    ).isEmpty()
