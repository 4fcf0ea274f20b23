"""A quality classifier that combines per-document text features with host and path priors.

A logistic regression on text statistics and spelling gives each document's log odds. Grouped aggregation over all
documents then fits a hierarchy of beta priors by the method of moments: a host's fraction of good documents is
shrunk toward the corpus rate, and a path's toward its host's. The shrinkage strength is estimated from the variance
between hosts and between paths, so a site with few documents stays near its parent. The document's likelihood
ratio updates the prior of its path.
"""

from __future__ import annotations

import json
import string
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
    lower,
    regexp_extract,
    struct,
    tanh,
    try_parse_url,
    when,
)

from ratelock.llm.batches import (
    WordBuffer,
    to_byte_strings,
    map_texts,
    offsets_to_parent_indices,
)
from ratelock.llm.documents import (
    IDENTITY_COLUMNS,
    bounded_sample,
    filter_by_identity,
    select_texts,
)
from ratelock.llm.groups import Groups
from ratelock.llm.spelling import fit_spelling, spelling_log_likelihood_ratio
from ratelock.sources.files import materialize, write_text

_BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "pauses": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+<=>@\\^_`{|}~",
    "line_breaks": b"\n",
    "beyond_ascii": bytes(range(0x80, 0x100)),
}
FEATURES = (
    *_BYTE_CLASSES,
    "short_words",
    "word_length",
    "stutter",
    "repeated_pairs",
    "log_words",
    "spelling",
)

# Smoothing terms added to every denominator, so that one unusual word does not dominate a short text's features.
_PRIOR_BYTES, _PRIOR_WORDS = 60, 10

# Repeated bigrams are counted within windows of this many words; over a whole text their rate would grow with length.
_SPAN_WORDS = 100

# Cap on the length feature. Length only matters when a text is too short for the other features to be reliable.
_SUFFICIENT_WORD_COUNT = 60

# Prior log odds that a good-looking text is random letters. Needed because labels rarely cover every kind of junk.
_GIBBERISH_LOG_ODDS = -10.0

_RIDGE_PENALTY = 1.0
_NEWTON_STEPS = 50

# Bounds on prior strength, as a pseudo-count of documents.
_MIN_STRENGTH, _MAX_STRENGTH = 2.0, 1e6

_BY_SITE = Groups(["host", "path"], within=IDENTITY_COLUMNS)
_BY_HOST = Groups(["host"], within=["path"])


def extract_url_levels(url_col: str) -> dict[str, Column]:
    """Extract a URL's host and top-level directory, for use as the `host` and `path` arguments."""
    host, path = (try_parse_url(url_col, lit(part)) for part in ("HOST", "PATH"))
    return {"host": lower(host), "path": regexp_extract(path, "^/([^/]*)/", 1)}


def _extract_features(batch: pa.RecordBatch, spelling: np.ndarray) -> dict:
    texts = to_byte_strings(batch["text"])
    histogram = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    )
    n_bytes = histogram.sum(axis=1) + _PRIOR_BYTES
    byte_ratios = {
        name: histogram[:, list(members)].sum(axis=1) / n_bytes
        for name, members in _BYTE_CLASSES.items()
    }

    words = WordBuffer(texts)
    row_idx = offsets_to_parent_indices(words.first)
    hashes = words.hashes()
    word_lengths = np.diff(words.starts) - 1
    same_row = row_idx[1:] == row_idx[:-1]
    window_idx = (
        (np.arange(len(row_idx)) - words.first[row_idx]) // _SPAN_WORDS
    ).astype(np.uint64)
    bigram_hashes = (hashes[:-1] * np.uint64(31) + hashes[1:]) >> np.uint64(
        24
    ) ^ window_idx[1:]
    bigram_keys = np.sort((row_idx[1:] << 40 | bigram_hashes.view(np.int64))[same_row])

    def mean_per_word(
        row_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(row_indices, weights, minlength=len(texts)) / (
            words.counts + _PRIOR_WORDS
        )

    spelling_llr = spelling_log_likelihood_ratio(batch["text"], spelling)
    return byte_ratios | {
        "spelling": spelling_llr / n_bytes,
        "spelling_evidence": spelling_llr,
        "short_words": mean_per_word(row_idx[word_lengths <= 3]),
        "word_length": np.log1p(mean_per_word(row_idx, word_lengths)),
        "stutter": mean_per_word(row_idx[1:][same_row & (hashes[1:] == hashes[:-1])]),
        "repeated_pairs": mean_per_word(
            bigram_keys[1:][bigram_keys[1:] == bigram_keys[:-1]] >> 40
        ),
        "log_words": np.log1p(np.minimum(words.counts, _SUFFICIENT_WORD_COUNT)),
    }


@dataclass(frozen=True)
class DocumentModel:
    """A logistic model of document quality over `FEATURES`, each clipped to the `ranges` seen in training.

    `base_rate` is the fraction of good training rows, and `spelling` holds their letter trigram weights. A text must
    also be more likely under the trigram model than as random letters, even if no labelled row was gibberish.
    """

    intercept: float
    weights: tuple[float, ...]
    ranges: tuple[tuple[float, float], ...]
    base_rate: float
    spelling: tuple[float, ...] = ()

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> DocumentModel:
        """Fit a ridge logistic regression by Newton's method. With no training rows, it always predicts 0.5."""
        if not len(labels):
            return cls(0.0, (), (), 0.5)
        mean = features.mean(axis=0)
        scale = np.maximum(features.std(axis=0), 0.01)
        design = np.column_stack([np.ones(len(labels)), (features - mean) / scale])
        coefs = np.zeros(design.shape[1])
        for _ in range(_NEWTON_STEPS):
            probs = 0.5 + 0.5 * np.tanh(design @ coefs / 2)
            hessian = design.T * (
                probs * (1 - probs)
            ) @ design + _RIDGE_PENALTY * np.eye(len(coefs))
            step = np.linalg.solve(
                hessian, design.T @ (labels - probs) - _RIDGE_PENALTY * coefs
            )
            coefs += step / max(1.0, np.abs(step).max())
            if np.abs(step).max() < 1e-8:
                break
        weights = coefs[1:] / scale
        base_rate = (labels.sum() + 1) / (len(labels) + 2)
        ranges = tuple(
            zip(features.min(axis=0).tolist(), features.max(axis=0).tolist())
        )
        return cls(
            float(coefs[0] - mean @ weights),
            tuple(weights.tolist()),
            ranges,
            float(base_rate),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a new JSON file."""
        write_text(spark, path, json.dumps({"features": FEATURES, **asdict(self)}))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DocumentModel:
        """Load a saved model. Raises `ValueError` if it was fitted on different features."""
        saved = json.loads(spark.read.text(path, wholetext=True).first().value)
        if tuple(saved["features"]) != FEATURES:
            raise ValueError(f"The model at {path} was fitted on other features")
        ranges = tuple(map(tuple, saved["ranges"]))
        return cls(
            saved["intercept"],
            tuple(saved["weights"]),
            ranges,
            saved["base_rate"],
            tuple(saved["spelling"]),
        )

    def log_odds(self) -> Column:
        """Return the log odds of good quality as an expression over the feature columns."""
        clipped = (
            least(greatest(name, lit(lo)), lit(hi))
            for name, (lo, hi) in zip(FEATURES, self.ranges)
        )
        linear_logit = sum(
            (value * weight for value, weight in zip(clipped, self.weights)),
            lit(self.intercept),
        )
        if not self.spelling:
            return linear_logit
        spelling_logit = F.col("spelling_evidence") - _GIBBERISH_LOG_ODDS
        return least(linear_logit, spelling_logit) - log1p(
            exp(-F.abs(linear_logit - spelling_logit))
        )


def _sigmoid(log_odds: Column) -> Column:
    return 0.5 + 0.5 * tanh(log_odds / 2)


def _logit(prob: Column) -> Column:
    clipped = least(greatest(prob, lit(1e-9)), lit(1 - 1e-9))
    return log(clipped / (1 - clipped))


def _estimate_prior_strength(
    rate: float, sum_squares: float, dof: float, effective_size: float
) -> float:
    """Estimate a beta prior's strength from the between-group variance in excess of sampling noise."""
    bernoulli_var = rate * (1 - rate)
    between_var = (
        (sum_squares - dof * bernoulli_var) / effective_size
        if dof > 0 and effective_size > 0
        else 0.0
    )
    return (
        min(max(bernoulli_var / between_var - 1, _MIN_STRENGTH), _MAX_STRENGTH)
        if between_var > 0
        else _MAX_STRENGTH
    )


@dataclass(frozen=True)
class SitePriors:
    """The corpus-wide fraction of good documents, and the host and path prior strengths as document pseudo-counts."""

    rate: float
    host_strength: float
    path_strength: float

    @classmethod
    def fit(cls, site_totals: DataFrame) -> SitePriors:
        """Estimate the priors from one row per path, with total and good document counts for the path and its host."""
        share_of_host = F.col("path_docs") / F.col("host_docs")
        terms = {
            "docs": F.col("path_docs"),
            "good": F.col("path_good"),
            "paths": lit(1),
            "hosts": share_of_host,
            "path_squares": F.col("path_good") ** 2 / F.col("path_docs"),
            "host_squares": F.col("host_good") ** 2
            / F.col("host_docs")
            * share_of_host,
            "path_crowding": F.col("path_docs") * share_of_host,
            "host_crowding": F.col("path_docs") * F.col("host_docs").cast("double"),
        }
        sums = site_totals.agg(
            *[
                coalesce(F.sum(term), lit(0.0)).alias(name)
                for name, term in terms.items()
            ]
        ).first()
        n_docs = max(sums.docs, 1)
        rate = (sums.good + 1) / (sums.docs + 2)
        between_host_ss = sums.host_squares - sums.good**2 / n_docs
        between_path_ss = sums.path_squares - sums.host_squares
        return cls(
            rate,
            _estimate_prior_strength(
                rate,
                between_host_ss,
                round(sums.hosts) - 1,
                n_docs - sums.host_crowding / n_docs,
            ),
            _estimate_prior_strength(
                rate,
                between_path_ss,
                round(sums.paths - sums.hosts),
                n_docs - sums.path_crowding,
            ),
        )


def _fit_spelling_on_good_docs(
    df: DataFrame, labels: DataFrame, id_col: str, label_col: str, max_rows: int
) -> tuple:
    good_ids = labels.where(F.col(label_col).cast("double") == 1).select(
        F.col(id_col).cast("long").alias("doc_id")
    )
    sample = broadcast(bounded_sample(good_ids, max_rows, "doc_id"))
    return fit_spelling(df.join(sample, "doc_id", "left_semi").select("text"))


def _with_features(df: DataFrame, spelling: tuple[float, ...]) -> DataFrame:
    """Replace the `text` column with the `FEATURES` and `spelling_evidence` columns."""
    feature_fields = [f"{name} float" for name in (*FEATURES, "spelling_evidence")]
    schema = ", ".join([df.drop("text").schema.toNullable().toDDL(), *feature_fields])
    return map_texts(
        df, partial(_extract_features, spelling=np.array(spelling, np.float32)), schema
    )


def _with_labels(
    df: DataFrame, labels: DataFrame, id_col: str, label_col: str
) -> DataFrame:
    # Salt null ids with the text-derived `version`, so that they are not all shuffled to one task.
    join_key = struct(
        "doc_id", when(F.col("doc_id").isNull(), F.col("version")).alias("version")
    ).alias("key")
    doc_labels = labels.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.col(label_col).cast("double").alias("label"),
    )
    doc_labels = doc_labels.dropna().withColumn("version", lit(None).cast("long"))
    mean_labels = doc_labels.groupBy(join_key).agg(avg("label").alias("label"))
    return df.select("*", join_key).join(mean_labels, "key", "left").drop("key")


def _has_words() -> Column:
    return F.col("log_words") > 0


def _fit_model(
    features: DataFrame, spelling: tuple[float, ...], max_rows: int
) -> DocumentModel:
    labelled = features.where(F.col("label").isNotNull() & _has_words())
    sample = (
        bounded_sample(labelled, max_rows, *IDENTITY_COLUMNS)
        .select("label", *FEATURES)
        .toArrow()
    )
    matrix = np.column_stack([sample[name].to_numpy() for name in FEATURES]).astype(
        np.float64
    )
    return replace(
        DocumentModel.fit(matrix, sample["label"].to_numpy()), spelling=spelling
    )


def fit_document_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_training_rows: int = 50_000,
) -> DocumentModel:
    """Fit the same model as `quality_scores`, so that it can be saved and applied to unlabelled crawls."""
    texts = select_texts(docs, id_col, text_col)
    spelling = _fit_spelling_on_good_docs(
        texts, labels, id_col, label_col, max_training_rows
    )
    features = _with_labels(_with_features(texts, spelling), labels, id_col, label_col)
    return _fit_model(
        materialize(features.where(F.col("label").isNotNull())),
        spelling,
        max_training_rows,
    )


def _aggregate_site_totals(scored: DataFrame) -> DataFrame:
    path_totals = _BY_SITE.summarize(
        scored, count("*").alias("path_docs"), F.sum("good").alias("path_good")
    )
    host_aggs = (
        F.sum("path_docs").alias("host_docs"),
        F.sum("path_good").alias("host_good"),
    )
    site_totals = _BY_HOST.with_summary(
        path_totals.withColumnRenamed("lanes", "site_lanes"), *host_aggs
    )
    return materialize(site_totals.withColumnRenamed("site_lanes", "lanes"))


def _leave_one_out_mean(level: str, prior_mean: Column, strength: float) -> Column:
    """Return a level's posterior mean, excluding the current document to avoid counting its evidence twice."""
    return (F.col(f"{level}_good") - F.col("good") + strength * prior_mean) / (
        F.col(f"{level}_docs") - 1 + strength
    )


def quality_scores(
    docs: DataFrame,
    labels: DataFrame | None = None,
    *,
    host: Column,
    path: Column,
    model: DocumentModel | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    threshold: float = 0.5,
    max_training_rows: int = 50_000,
) -> DataFrame:
    """Score every document. `labels` has `id_col` and `label_col`, which is 1 for good and 0 for bad.

    Unless a `model` is given, one is fitted on at most `max_training_rows` labelled rows. The site priors use
    every document's label, or its predicted probability if unlabelled. Returns one row per input row:
    `doc_id`, `kept`, `quality` (the posterior probability of being good), `text_quality` (from the text alone),
    `host_prior`, `path_prior`, `host`, `path` and `version`.

    A null or blank text has quality 0. A null host or path is treated as "". Null labels are ignored and
    duplicate labels averaged; with no training data, every text has quality 0.5. `threshold` is inclusive.
    Null ids and duplicate rows are scored normally, long texts are not truncated, and empty input gives
    empty output. Other columns are never read.
    """
    site_cols = [
        coalesce(col.cast("string"), lit("")).alias(name)
        for name, col in (("host", host), ("path", path))
    ]
    if labels is None and model is None:
        raise ValueError("Scoring needs labels or a fitted model")
    texts = select_texts(docs, id_col, text_col, *site_cols)
    spelling = (
        model.spelling
        if model
        else _fit_spelling_on_good_docs(
            texts, labels, id_col, label_col, max_training_rows
        )
    )
    features = _with_features(texts, spelling)
    if labels is None:
        features = materialize(features.withColumn("label", lit(None).cast("double")))
    else:
        features = materialize(_with_labels(features, labels, id_col, label_col))
    model = model or _fit_model(features, spelling, max_training_rows)

    scored = features.withColumn("evidence", model.log_odds())
    scored = scored.withColumn("good", coalesce("label", _sigmoid(F.col("evidence"))))
    site_totals = _aggregate_site_totals(scored)
    priors = SitePriors.fit(site_totals)
    prior_shift = _logit(F.col("path_prior")) - _logit(lit(model.base_rate))
    return (
        _BY_SITE.attach(scored, site_totals)
        .withColumn(
            "host_prior",
            _leave_one_out_mean("host", lit(priors.rate), priors.host_strength),
        )
        .withColumn(
            "path_prior",
            _leave_one_out_mean("path", F.col("host_prior"), priors.path_strength),
        )
        .withColumn(
            "quality",
            when(
                _has_words(), F.round(_sigmoid(F.col("evidence") + prior_shift), 9)
            ).otherwise(0.0),
        )
        .withColumns(
            {
                "kept": F.col("quality") >= threshold,
                "text_quality": _sigmoid(F.col("evidence")),
            }
        )
        .select(
            "doc_id",
            "kept",
            "quality",
            "text_quality",
            "host_prior",
            "path_prior",
            "host",
            "path",
            "version",
        )
    )


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame | None = None,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    **options,
) -> DataFrame:
    """Return the rows that `quality_scores` marks as `kept` under these options, preserving all columns."""
    scores = quality_scores(docs, labels, id_col=id_col, text_col=text_col, **options)
    return filter_by_identity(docs, scores.where("kept"), id_col, text_col, once=False)
