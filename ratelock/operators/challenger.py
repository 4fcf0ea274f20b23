"""Logistic regression model of funding probability, used as a challenger to the pull-through grid."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ratelock.functions.money import clip
from ratelock.operators.timeline import latest_per_key
from ratelock.settings import MODEL, PullThroughModel

_CATEGORICAL_FEATURES = (
    "last_open_status",
    "channel",
    "purpose",
    "product",
    "rate_itm_bucket",
    "occupancy",
)

# (centre, scale) of each numeric feature. Centring means a missing value is treated as the typical value.
_FEATURE_SCALES = {
    "price_move_pts": (0, 0.5),
    "original_upb": (350_000, 150_000),
    "fico": (740, 50),
    "ltv": (78, 15),
    "dti": (37, 8),
}
_MAX_Z_SCORE = 4


def with_features(resolved_locks: DataFrame, eligibility: DataFrame) -> DataFrame:
    """Build model features for resolved locks, using credit attributes from the latest lock-event record."""
    lock_events = eligibility.where(col("event_type") == "lock").select(
        "lock_id", "as_of_ts", "loan_id", "occupancy", "fico", "ltv", "dti"
    )
    scaled_features = [
        clip(
            (col(name).cast("double") - centre) / scale, -_MAX_Z_SCORE, _MAX_Z_SCORE
        ).alias(name)
        for name, (centre, scale) in _FEATURE_SCALES.items()
    ]
    latest_credit = latest_per_key(lock_events, ["lock_id"], ["as_of_ts", "loan_id"])
    return resolved_locks.join(latest_credit, "lock_id", "left").select(
        "lock_id", "resolve_ts", "funded_ind", *_CATEGORICAL_FEATURES, *scaled_features
    )


def fit_challenger(training_data: DataFrame) -> PipelineModel:
    """Fit the challenger model. Feature hashing needs no pass over the data and handles unseen categories."""
    hasher = FeatureHasher(
        inputCols=[*_CATEGORICAL_FEATURES, *_FEATURE_SCALES],
        outputCol="features",
        numFeatures=4096,
    )
    regression = LogisticRegression(
        labelCol="funded_ind", family="binomial", regParam=0.01, maxIter=50, tol=1e-5
    )
    return Pipeline(stages=[hasher, regression]).fit(training_data)


def predict(
    locks: DataFrame, challenger: PipelineModel | None, model: PullThroughModel = MODEL
) -> DataFrame:
    """Predict each lock's funding probability, clipped to the grid's bounds; use the default rate if no challenger."""
    if challenger is None:
        return locks.select(
            "lock_id", "funded_ind", lit(float(model.default_rate)).alias("pt_model")
        )
    probability = clip(vector_to_array(col("probability"))[1], model.floor, model.cap)
    return challenger.transform(locks).select(
        "lock_id", "funded_ind", probability.alias("pt_model")
    )
