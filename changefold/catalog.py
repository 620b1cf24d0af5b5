"""Registry of queries and streaming jobs, and a factory that builds jobs from settings."""

from __future__ import annotations

import dataclasses
import inspect
import typing
from collections.abc import Callable, Mapping
from datetime import timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from changefold.plans.errors import validate_definition_keys, resolve_option
from changefold.queries import (
    alerts,
    changes,
    collections,
    connectors,
    dashboards,
    indices,
    models,
    monitoring,
    state,
    transaction_streams,
    transactions,
    writes,
)
from changefold.streaming.alerts import (
    AlertCooldownJob,
    FeedStallJob,
    PriceChangeAlertJob,
    SavedFilterAlertJob,
    TrendAlertJob,
)
from changefold.streaming.bootstrap import IndexBootstrapJob
from changefold.streaming.connectors import (
    AuditedIndexSinkJob,
    CaptureJob,
    ChainedCaptureJob,
    FeedToIndexJob,
    IndexSinkJob,
)
from changefold.streaming.dashboards import LiveDashboardJob, TimedPanelsJob
from changefold.streaming.job import StreamingJob
from changefold.streaming.landing import (
    EnvelopeIngestJob,
    FeedArchiveJob,
    TopicArchiveJob,
)
from changefold.streaming.payments import PaymentMatchJob
from changefold.streaming.scores import LeaderboardJob, ScoreSeriesJob
from changefold.streaming.state import StateJob, StoreRevenueJob, UserSummaryJob
from changefold.streaming.totals import (
    LocationTotalsJob,
    UserSessionsJob,
    UserTotalsJob,
    WindowAverageJob,
)
from changefold.streaming.transactions import (
    ExpiringDedupJob,
    QuarantineJob,
    TransactionIngestJob,
    TransactionJob,
)
from changefold.streaming.watch import ChangeLogJob, ChangeRatesJob

_QUERY_MODULES = (
    transactions,
    transaction_streams,
    changes,
    state,
    connectors,
    indices,
    collections,
    writes,
    dashboards,
    alerts,
    monitoring,
    models,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in _QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}

JOBS: dict[str, type[StreamingJob]] = {
    "transactions": TransactionJob,
    "transaction_ingest": TransactionIngestJob,
    "quarantine": QuarantineJob,
    "expiring_dedup": ExpiringDedupJob,
    "user_totals": UserTotalsJob,
    "window_averages": WindowAverageJob,
    "location_totals": LocationTotalsJob,
    "user_sessions": UserSessionsJob,
    "payment_match": PaymentMatchJob,
    "topic_archive": TopicArchiveJob,
    "feed_archive": FeedArchiveJob,
    "envelope_ingest": EnvelopeIngestJob,
    "capture": CaptureJob,
    "index_sink": IndexSinkJob,
    "audited_index_sink": AuditedIndexSinkJob,
    "index_bootstrap": IndexBootstrapJob,
    "feed_to_index": FeedToIndexJob,
    "chained_capture": ChainedCaptureJob,
    "change_log": ChangeLogJob,
    "change_rates": ChangeRatesJob,
    "state": StateJob,
    "store_revenue": StoreRevenueJob,
    "user_summary": UserSummaryJob,
    "score_series": ScoreSeriesJob,
    "leaderboard": LeaderboardJob,
    "live_dashboard": LiveDashboardJob,
    "timed_panels": TimedPanelsJob,
    "alert_cooldown": AlertCooldownJob,
    "price_change_alerts": PriceChangeAlertJob,
    "trend_alerts": TrendAlertJob,
    "saved_filter_alerts": SavedFilterAlertJob,
    "feed_stalls": FeedStallJob,
}


def job_from_settings(spark: SparkSession, settings: Mapping[str, Any]) -> StreamingJob:
    """Build the job named by ``settings["job"]``, using the other entries as its fields. Durations are in seconds."""
    job_type = resolve_option(settings.get("job"), JOBS, "job")
    return _build_from_settings(
        job_type,
        {"spark": spark}
        | {name: value for name, value in settings.items() if name != "job"},
    )


def _build_from_settings(settings_type: type, settings: Mapping[str, Any]) -> Any:
    fields = dataclasses.fields(settings_type)
    required = [
        field.name
        for field in fields
        if field.default is field.default_factory is dataclasses.MISSING
    ]
    validate_definition_keys(
        settings,
        required,
        [field.name for field in fields if field.name not in required],
    )
    type_hints = typing.get_type_hints(settings_type)
    return settings_type(
        **{
            name: _convert_setting(value, type_hints[name])
            for name, value in settings.items()
        }
    )


def _convert_setting(value: Any, type_hint: Any) -> Any:
    for candidate_type in (type_hint, *typing.get_args(type_hint)):
        if value is not None and candidate_type is timedelta:
            return timedelta(seconds=value)
        if value is not None and dataclasses.is_dataclass(candidate_type):
            return _build_from_settings(candidate_type, value)
    return value
