"""Frequency-based anomaly detection for the updates in each collection.

Each update is described by categorical features, with the name in ``trait`` and the value in ``outcome``:

``fields``        the fields that it sets, sets to null or removes
``step:<field>``  the signed power-of-two bucket of each numeric field's delta, such as ``-2^5`` for -40
``pause``         the seconds since the document's previous change, bucketed the same way

The model stores the frequency of each outcome per collection and feature. An outcome's ``rarity`` is an empirical
p-value: the fraction of observations whose outcome is at most as frequent. An outcome is anomalous if its rarity
is below ``1 / sqrt(n)`` for n observations, so the threshold tightens as data accumulates, and a feature whose
outcomes are all infrequent produces no anomalies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changefold.folders import keeps_only_result, materialize
from changefold.functions.documents import (
    as_double,
    join_sorted_names,
    empty_if_null,
    with_computed_column,
)
from changefold.operators.changes import REMOVED_FIELDS, is_operation
from changefold.operators.history import document_timeline, parse_events
from changefold.operators.keyed import lookup_join
from changefold.operators.timeline import WindowFrame, RunningAggregate
from changefold.schema import DOCUMENT_KEY

_EVENT_COLUMNS = ["seq", *DOCUMENT_KEY, "event_time"]
_FEATURE_KEY = ["db_name", "coll_name", "trait"]


@keeps_only_result
def detect_change_anomalies(changes: DataFrame) -> DataFrame:
    """Fit a frequency model on a change feed and return the anomalous updates in that same feed."""
    features = materialize(extract_update_features(changes))
    return detect_anomalous_updates(
        features, materialize(fit_frequency_model(features))
    )


def extract_update_features(changes: DataFrame) -> DataFrame:
    """Return one row per distinct update and feature, with its ``outcome`` and, for deltas, the bucket's ``size``."""
    timeline = document_timeline(changes).refined_by("trait")
    with_previous = timeline.scan(
        _extract_observations(changes),
        previous=RunningAggregate("nearest", F.col("level"), WindowFrame.BEFORE),
    )

    delta = F.col("level") - F.col("previous")
    exponent = F.floor(F.log2(F.abs(delta)))
    bucket_label = F.concat(
        F.when(delta < 0, "-2^").otherwise("+2^"), exponent.cast("string")
    )
    features = with_previous.filter(is_operation("update")).select(
        *_EVENT_COLUMNS,
        "trait",
        F.coalesce("outcome", F.when(delta == 0, "0").otherwise(bucket_label)).alias(
            "outcome"
        ),
        F.when(delta == 0, 0.0).otherwise(F.pow(2, exponent)).alias("size"),
    )
    return features.dropna(subset=["outcome"])


def fit_frequency_model(features: DataFrame) -> DataFrame:
    """Compute the count ``n``, the ``rarity`` and the ``is_rare`` flag per collection, feature and outcome."""
    outcome_counts = features.groupBy(*_FEATURE_KEY, "outcome", "size").agg(
        F.count("*").alias("n")
    )
    by_feature = Window.partitionBy(*_FEATURE_KEY)
    n_observed = F.sum("n").over(by_feature)
    rarity = F.sum("n").over(by_feature.orderBy("n")) / n_observed
    return outcome_counts.withColumns(
        {"rarity": rarity, "is_rare": rarity < 1 / F.sqrt(n_observed)}
    )


def detect_anomalous_updates(features: DataFrame, model: DataFrame) -> DataFrame:
    """Return the updates that have a rare or unseen outcome, each with its rarest outcome.

    Field deltas smaller than the mode are ignored: they are rare only because small power-of-two buckets are narrow.
    """
    modes = model.groupBy(*_FEATURE_KEY).agg(
        F.max(F.struct("n", "size"))["size"].alias("usual_size")
    )
    scored = lookup_join(
        features, model.drop("size"), [*_FEATURE_KEY, "outcome"]
    ).fillna({"rarity": 0, "is_rare": True})
    is_small_delta = F.col("trait").startswith("step:") & (
        F.col("size") < F.col("usual_size")
    )
    anomalies = lookup_join(scored.filter("is_rare"), modes, _FEATURE_KEY).filter(
        ~is_small_delta.eqNullSafe(True)
    )

    rarest = F.min_by(
        F.struct("trait", "outcome", "rarity"), F.struct("rarity", "trait")
    ).alias("rarest")
    updates = anomalies.groupBy(*_EVENT_COLUMNS).agg(
        rarest, F.count("*").alias("n_odd_traits")
    )
    return updates.select(*_EVENT_COLUMNS, "rarest.*", "n_odd_traits")


def _extract_observations(changes: DataFrame) -> DataFrame:
    """Return one row per event and feature, with a numeric ``level`` for deltas or a categorical ``outcome``."""
    # Encode event-level features as two synthetic fields; the store forbids real field names starting with "$".
    synthetic = {
        "$pause": F.unix_seconds("event_time"),
        "$fields": F.when(is_operation("update"), _changed_fields()),
    }
    synthetic_map = F.map_from_arrays(
        F.lit(list(synthetic)),
        F.array(*(value.cast("variant") for value in synthetic.values())),
    )
    entries = F.concat(
        F.map_entries(empty_if_null(F.col("payload"))), F.map_entries(synthetic_map)
    )
    fields = (
        parse_events(changes)
        .withColumn("entries", entries)
        .select("*", F.inline("entries"))
    )

    name, value = F.col("key"), F.col("value")
    observations = with_computed_column(fields, "level", as_double(value)).select(
        *_EVENT_COLUMNS,
        "operation_type",
        F.when(name.isin(*synthetic), F.substr(name, F.lit(2)))
        .otherwise(F.concat(F.lit("step:"), name))
        .alias("trait"),
        "level",
        F.when(name == "$fields", value.cast("string")).alias("outcome"),
    )
    return observations.dropna(how="all", subset=["level", "outcome"])


def _changed_fields() -> Column:
    """Return the names of the fields that an update changes, labelling those it sets to null or removes."""

    def format_field(field: Column) -> Column:
        return F.concat_ws(
            " ", field["key"], F.when(F.is_variant_null(field["value"]), "null")
        )

    updated = F.transform(F.map_entries("payload"), format_field)
    removed = F.transform(
        REMOVED_FIELDS, lambda name: F.concat(name, F.lit(" removed"))
    )
    return join_sorted_names(F.flatten(F.array_compact(F.array(updated, removed))))
