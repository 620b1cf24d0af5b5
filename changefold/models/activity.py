"""Predict the probability that a user is active, using logistic regression on profile features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changefold.models.segments import filter_finite

ACTIVITY_FEATURES = (
    "score",
    "age",
    "login_attempts",
    "average_session_time_in_minutes",
)

# Ids end in a hexadecimal digit, so these suffixes hold out a quarter of the labelled profiles.
_HOLDOUT_SUFFIXES = ["0", "1", "2", "3"]


def score_activity(
    users: DataFrame, features: Sequence[str] = ACTIVITY_FEATURES
) -> DataFrame:
    """Fit on the train split and return the ``split_name`` and ``active_probability`` of every complete profile."""
    split = (
        F.when(F.col("is_active").isNull(), "unlabelled")
        .when(F.substring("doc_id", -1, 1).isin(_HOLDOUT_SUFFIXES), "test")
        .otherwise("train")
    )
    profiles = filter_finite(users, features).withColumn("split_name", split)
    feature_cols = [F.col(name).cast("double") for name in features]
    probability = _fit_model(
        profiles.filter(F.col("split_name") == "train"), feature_cols
    )
    return profiles.select(
        "doc_id", "is_active", "split_name", probability.alias("active_probability")
    )


def _fit_model(labelled: DataFrame, feature_cols: Sequence[Column]) -> Column:
    """Return the fitted model as a column expression, or a smoothed base rate if there are fewer than two classes."""
    n_rows, n_active = labelled.agg(F.count("*"), F.count_if("is_active")).first()
    if n_active in (0, n_rows):
        return F.lit((n_active + 1) / (n_rows + 2))
    examples = labelled.select(
        array_to_vector(F.array(*feature_cols)).alias("features"),
        F.col("is_active").cast("double").alias("label"),
    )
    model = LogisticRegression(maxIter=50).fit(examples)
    log_odds = sum(
        (col * float(weight) for col, weight in zip(feature_cols, model.coefficients)),
        model.intercept,
    )
    return 1 / (1 + F.exp(-log_odds))
