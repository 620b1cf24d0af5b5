"""User segmentation by k-means clustering on standardised profile features."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add, and_

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changefold.folders import cached
from changefold.functions.numbers import is_finite

SEGMENT_FEATURES = (
    "age",
    "score",
    "account_balance",
    "transaction_count",
    "average_session_time_in_minutes",
)

_ROWS_PER_TASK = 250_000
_MIN_TASKS = 8


def filter_finite(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the rows whose features are all non-null and finite."""
    return rows.filter(
        reduce(and_, (is_finite(F.col(name).cast("double")) for name in features))
    )


def segment_users(
    users: DataFrame,
    features: Sequence[str] = SEGMENT_FEATURES,
    k: int = 4,
    n_starts: int = 3,
) -> DataFrame:
    """Assign every complete profile a ``segment`` and compute its ``squared_distance`` to the segment's centroid.

    Keeps the lowest-cost model of ``n_starts`` seeded runs. Rows are repartitioned and sorted by id first, so the
    clustering does not depend on input order or file layout.
    """
    profiles = filter_finite(users, features)
    n_rows, scaled_features = _standardise_features(profiles, features)
    points = profiles.select("doc_id", "user_id", scaled_features.alias("point"))
    if n_rows == 0:
        return points.select(
            "doc_id",
            "user_id",
            F.lit(0).alias("segment"),
            F.lit(0.0).alias("squared_distance"),
        )

    vectors = points.withColumn("features", array_to_vector("point"))
    n_partitions = max(_MIN_TASKS, n_rows // _ROWS_PER_TASK)
    partitioned = vectors.repartition(n_partitions, "doc_id").sortWithinPartitions(
        "doc_id"
    )
    with cached(partitioned.select("features")) as training:
        estimators = [
            KMeans(k=k, seed=seed, maxIter=50, tol=0.01, predictionCol="segment")
            for seed in range(n_starts)
        ]
        model = min(
            (kmeans.fit(training) for kmeans in estimators),
            key=lambda fitted: fitted.summary.trainingCost,
        )

    clustered = model.transform(vectors)
    dims = range(len(features))
    centroids = dict(
        clustered.groupBy("segment")
        .agg(F.array(*(F.avg(F.col("point")[i]) for i in dims)))
        .collect()
    )
    centroid = F.lit(
        [centroids.get(segment, [0.0] * len(features)) for segment in range(k)]
    )[F.col("segment")]
    squared_distance = reduce(
        add, (F.pow(F.col("point")[i] - centroid[i], 2) for i in dims)
    )
    return clustered.select(
        "doc_id", "user_id", "segment", squared_distance.alias("squared_distance")
    )


def _standardise_features(
    rows: DataFrame, features: Sequence[str]
) -> tuple[int, Column]:
    """Return the row count and the features scaled to zero mean and unit variance. Constant features become 0."""
    feature_cols = [F.col(name).cast("double") for name in features]
    aggregates = (
        F.array(F.avg(col), F.when(F.min(col) < F.max(col), F.stddev_pop(col)))
        for col in feature_cols
    )
    n_rows, *stats = rows.agg(F.count("*"), *aggregates).first()
    scaled = [
        (col - mean) / stddev if stddev else F.lit(0.0)
        for col, (mean, stddev) in zip(feature_cols, stats)
    ]
    return n_rows, F.array(*scaled)
