"""Test ML models against NumPy baselines and held-out data."""

import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from changefold.models import anomalies
from changefold.models.activity import ACTIVITY_FEATURES, score_activity
from changefold.models.segments import SEGMENT_FEATURES, segment_users
from changefold.models.volume import forecast_change_volume
from changefold.operators.collections import filter_live, typed_users
from changefold.queries import models
from changefold.schema import COLLECTION_NAMES
from changefold.sources.tables import read_table
from tests.awkward_tables import START
from tests.building import at_minute, make_event, make_dataframe
from tests.comparing import collect_dicts, collect_tuples


def collect_complete_profiles(users, features) -> tuple[list[str], np.ndarray]:
    rows = [
        row
        for row in collect_tuples(users.select("doc_id", *features).dropna())
        if np.isfinite(np.float64(row[1:])).all()
    ]
    return [row[0] for row in rows], np.float64([row[1:] for row in rows])


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


def k_means_cost(points: np.ndarray, seed: int) -> float:
    rng = np.random.default_rng(seed)
    centroids = rng.choice(points, 1)
    while len(centroids) < 4:
        weights = squared_distances(points, centroids).min(axis=1)
        centroids = np.vstack(
            [centroids, rng.choice(points, p=weights / weights.sum())]
        )
    for _ in range(100):
        assignments = squared_distances(points, centroids).argmin(axis=1)
        centroids = np.array(
            [
                points[assignments == segment].mean(axis=0)
                for segment in np.unique(assignments)
            ]
        )
    return squared_distances(points, centroids).min(axis=1).sum()


def area_under_curve(scores: np.ndarray, labels: np.ndarray) -> float:
    return (np.sign(scores[labels][:, None] - scores[~labels][None]).mean() + 1) / 2


def test_segmentation_cost_is_close_to_best_of_ten_k_means_runs(spark, any_dir):
    ids, points = collect_complete_profiles(
        typed_users(filter_live(read_table(spark, any_dir, "user_docs"))),
        SEGMENT_FEATURES,
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    actual_ids, segments, distances = map(
        np.array,
        zip(
            *collect_tuples(
                models.user_segments(spark, any_dir),
                "doc_id",
                "segment",
                "squared_distance",
            )
        ),
    )
    assert list(actual_ids) == ids and set(segments) == {0, 1, 2, 3}

    centroid_distances = squared_distances(
        points,
        np.array([points[segments == segment].mean(axis=0) for segment in range(4)]),
    )
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(ids)), segments], abs=1e-9
    )
    assert (centroid_distances.argmin(axis=1) == segments).mean() >= 0.95
    assert distances.sum() <= 1.1 * min(
        k_means_cost(points, seed) for seed in range(10)
    )


def test_segments_are_independent_of_partitioning(spark, awkward_dir):
    users = typed_users(read_table(spark, awkward_dir, "user_docs"))
    assignments = [
        collect_tuples(segment_users(df, n_starts=1), "doc_id", "segment")
        for df in (users, users.repartition(5))
    ]
    assert assignments[0] == assignments[1]


def test_segment_count_does_not_exceed_distinct_points(spark):
    rows = [(str(user_id), user_id, user_id % 2, 0.1) for user_id in range(9)]
    users = make_dataframe(
        spark, "doc_id string, user_id bigint, a double, b double", rows
    )
    result = collect_tuples(
        segment_users(users, ["a", "b"], n_starts=1), "segment", "squared_distance"
    )
    assert sorted(Counter(segment for segment, _ in result).values()) == [4, 5]
    assert max(distance for _, distance in result) < 1e-20


def test_activity_model_matches_logistic_regression_on_held_out_profiles(
    spark, sample_dir
):
    ids, features = collect_complete_profiles(
        read_table(spark, sample_dir, "user_docs"), ACTIVITY_FEATURES
    )
    predictions = collect_tuples(models.user_activity_model(spark, sample_dir))
    actual_ids, labels, splits, probabilities = map(np.array, zip(*predictions))
    assert list(actual_ids) == ids
    assert list(splits) == [
        "unlabelled" if label is None else "test" if doc_id[-1] in "0123" else "train"
        for doc_id, label in zip(ids, labels)
    ]

    labels, train, test = labels.astype(bool), splits == "train", splits == "test"
    design_matrix = np.column_stack([features, np.ones(len(ids))])
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(20):
        fitted = 1 / (1 + np.exp(-design_matrix[train] @ weights))
        hessian = (
            design_matrix[train].T * (fitted * (1 - fitted)) @ design_matrix[train]
        )
        weights += np.linalg.solve(
            hessian, design_matrix[train].T @ (labels[train] - fitted)
        )
    baseline_auc = area_under_curve(design_matrix[test] @ weights, labels[test])
    assert (
        area_under_curve(probabilities[test], labels[test])
        >= baseline_auc - 0.005
        > 0.55
    )


def test_held_out_labels_do_not_leak_into_activity_model(spark, awkward_dir):
    users = read_table(spark, awkward_dir, "user_docs")
    flipped_labels_df = users.withColumn(
        "is_active", F.col("is_active") != F.col("doc_id").rlike("[0-3]$")
    )
    scores = [
        collect_tuples(score_activity(df), "doc_id", "active_probability")
        for df in (users, flipped_labels_df)
    ]
    assert scores[0] == scores[1]


def test_activity_model_handles_single_class(spark, awkward_dir):
    users = read_table(spark, awkward_dir, "user_docs").withColumn(
        "is_active", F.lit(True)
    )
    ((probability,),) = collect_tuples(
        score_activity(users).select("active_probability").distinct()
    )
    assert 0.9 < probability < 1


def test_forecast_error_is_within_tolerance_of_hourly_mean_baseline(spark, any_dir):
    changes = read_table(spark, any_dir, "change_events").filter("db_name = 'mass'")
    events = set(collect_tuples(changes, "seq", "coll_name", "event_time"))
    counts = Counter(
        (name, (time - START) // timedelta(hours=1)) for _, name, time in events
    )
    forecast_keys = [
        (name, hour) for name in COLLECTION_NAMES for hour in range(288, 336)
    ]

    result = collect_tuples(models.change_volume_forecast(spark, any_dir))
    assert [row[:3] for row in result] == [
        (name, at_minute(60 * hour), counts[name, hour]) for name, hour in forecast_keys
    ]
    assert all(row[3] >= 0 for row in result)
    hourly_means = [
        np.mean([counts[name, train_hour] for train_hour in range(hour % 24, 288, 24)])
        for name, hour in forecast_keys
    ]
    baseline_error = sum(
        abs(counts[key] - mean) for key, mean in zip(forecast_keys, hourly_means)
    )
    assert (
        sum(abs(actual - forecast) for _, _, actual, forecast in result)
        <= 1.05 * baseline_error
    )


def test_events_after_training_window_do_not_affect_forecast(spark, sample_dir):
    changes = read_table(spark, sample_dir, "change_events")
    training_df = changes.filter(F.col("event_time") < START + timedelta(days=5))
    forecasts = [
        collect_tuples(
            forecast_change_volume(df, COLLECTION_NAMES, START, 5),
            "coll_name",
            "hour_start",
            "forecast_events",
        )
        for df in (changes, training_df)
    ]
    assert forecasts[0] == forecasts[1]


@pytest.mark.usefixtures("any_slicing")
def test_detects_injected_anomalies_in_held_out_feed(spark):
    def make_normal_events(seed: int) -> list[dict]:
        choice = random.Random(seed).choice
        prices = dict.fromkeys("abcd", 1000)
        events = []
        for seq in range(800):
            doc_id = "abcd"[seq % 4]
            prices[doc_id] += choice([-3, -2, 2, 3, 5])
            events.append(
                make_event(
                    seq,
                    "update",
                    doc_id,
                    {"price": prices[doc_id], **choice([{}, {"note": "n"}])},
                )
            )
        return events

    held_out = make_normal_events(2)
    latest_updates = {
        change["doc_id"]: change["update_description"]["updated_fields"]
        for change in held_out
    }
    held_out += [
        make_event(800, "update", "a", {"price": 1_000_000}),
        make_event(801, "update", "b", {"note": None}, removed=["price"]),
        make_event(
            802,
            "update",
            "c",
            {"price": int(latest_updates["c"].split()[1].strip(",}")) + 2},
            event_time=at_minute(99_000),
        ),
    ]
    model = anomalies.fit_frequency_model(
        anomalies.extract_update_features(
            make_dataframe(spark, "change_events", make_normal_events(1))
        )
    )
    changes = make_dataframe(spark, "change_events", held_out)
    expected = [(800, "step:price"), (801, "fields"), (802, "pause")]
    assert (
        collect_tuples(
            anomalies.detect_anomalous_updates(
                anomalies.extract_update_features(changes), model
            ),
            "seq",
            "trait",
        )
        == expected
    )
    assert (
        collect_tuples(anomalies.detect_change_anomalies(changes), "seq", "trait")
        == expected
    )


def test_anomaly_rate_is_low_on_sample_data(spark, sample_dir):
    updates = read_table(spark, sample_dir, "change_events").filter(
        "operation_type = 'update'"
    )
    alerts = collect_dicts(models.change_anomaly_detection(spark, sample_dir))
    assert (
        0
        < len({alert["seq"] for alert in alerts})
        == len(alerts)
        < 0.1 * updates.count()
    )
