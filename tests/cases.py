"""Test cases pairing every query that can be expressed in SQL with its reference SQL."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from changefold.queries import (
    alerts,
    alerts_sql,
    changes,
    changes_sql,
    collections,
    collections_sql,
    connectors,
    connectors_sql,
    dashboards,
    dashboards_sql,
    indices,
    indices_sql,
    monitoring,
    monitoring_sql,
    state,
    state_sql,
    transaction_streams,
    transaction_streams_sql,
    transactions,
    transactions_sql,
    writes,
    writes_sql,
)


class QueryCase(NamedTuple):
    """A query and its reference SQL. ``json_columns`` are compared as JSON, ignoring formatting."""

    query: Callable[[SparkSession, str], DataFrame]
    sql: str
    json_columns: Sequence[str] = ()


CASES = [
    QueryCase(transactions.decode_json, transactions_sql.DECODED_RECORDS),
    QueryCase(
        transactions.filter_amount, transactions_sql.LARGE_TRANSACTIONS_WITH_DUPLICATES
    ),
    QueryCase(transactions.add_surcharge, transactions_sql.SURCHARGED_TRANSACTIONS),
    QueryCase(transactions.alert_high_value, transactions_sql.HIGH_VALUE_STORED),
    QueryCase(transactions.sink_alerts, transactions_sql.HIGH_VALUE_ARRIVED),
    QueryCase(
        transactions.dedup_transactions, transactions_sql.DEDUPLICATED_TRANSACTIONS
    ),
    QueryCase(transactions.user_totals, transactions_sql.USER_TOTALS),
    QueryCase(
        transactions.user_avg_by_timestamp, transactions_sql.USER_AVERAGES_BY_TIMESTAMP
    ),
    QueryCase(transactions.user_avg_5min, transactions_sql.USER_AVERAGES_BY_WINDOW),
    QueryCase(transactions.enrich_ip_range, transactions_sql.RANGE_LOCATIONS),
    QueryCase(transactions.enrich_location_udf, transactions_sql.UNKNOWN_LOCATIONS),
    QueryCase(transactions.enrich_location_custom, transactions_sql.ZONE_LOCATIONS),
    QueryCase(transactions.quarantine_bad_records, transactions_sql.REJECTED_RECORDS),
    QueryCase(
        transactions.transaction_backfill_merge, transactions_sql.BACKFILLED_AND_MERGED
    ),
    QueryCase(
        transactions.transactions_with_balance, transactions_sql.TRANSACTION_BALANCES
    ),
    QueryCase(
        transaction_streams.transaction_stream_job,
        transaction_streams_sql.SERVED_TRANSACTIONS,
    ),
    QueryCase(
        transaction_streams.stream_fanout, transaction_streams_sql.RECORD_OUTCOMES
    ),
    QueryCase(
        transaction_streams.stream_user_totals, transaction_streams_sql.USER_TOTALS
    ),
    QueryCase(
        transaction_streams.stream_user_avg_5min,
        transaction_streams_sql.USER_AVERAGES_BY_WINDOW,
    ),
    QueryCase(
        transaction_streams.stream_location_sliding_totals,
        transaction_streams_sql.LOCATION_SLIDING_TOTALS,
    ),
    QueryCase(
        transaction_streams.stream_user_sessions, transaction_streams_sql.USER_SESSIONS
    ),
    QueryCase(
        transaction_streams.stream_alert_cooldown, transaction_streams_sql.NOTIFICATIONS
    ),
    QueryCase(
        transaction_streams.stream_sale_payment_match,
        transaction_streams_sql.SALE_PAYMENTS,
    ),
    QueryCase(
        connectors.change_capture_publish_job,
        connectors_sql.PUBLISHED_VERSIONS,
        ["record_value"],
    ),
    QueryCase(
        connectors.index_sink_upsert_job,
        connectors_sql.COLLECTION_INDICES,
        ["document"],
    ),
    QueryCase(
        connectors.wildcard_sink_upsert_job,
        connectors_sql.SAMPLE_DATABASE_INDICES,
        ["document"],
    ),
    QueryCase(
        connectors.change_feed_to_index_job,
        connectors_sql.LATEST_PUBLISHED_VERSIONS,
        ["document"],
    ),
    QueryCase(
        connectors.index_delete_propagation_job,
        connectors_sql.EXISTING_INDEXED_DOCUMENTS,
    ),
    QueryCase(
        connectors.tagged_insert_capture_job,
        connectors_sql.TAGGED_INSERT_INDEX,
        ["document"],
    ),
    QueryCase(
        connectors.user_keyed_capture_job,
        connectors_sql.LATEST_VERSIONS_BY_USER,
        ["document"],
    ),
    QueryCase(
        connectors.index_bootstrap_job,
        connectors_sql.BOOTSTRAPPED_INDICES,
        ["document"],
    ),
    QueryCase(connectors.index_sink_dead_letter_job, connectors_sql.RECORD_OUTCOMES),
    QueryCase(connectors.source_topic_stream, connectors_sql.SALES_TOPIC_RECORDS),
    QueryCase(connectors.stream_resume, connectors_sql.ALL_RECORDS),
    QueryCase(
        connectors.source_topic_select, connectors_sql.RECORDS_OF_ANY_SALES_TOPIC
    ),
    QueryCase(
        connectors.sink_topic_publish,
        connectors_sql.PUBLISHED_FULL_DOCUMENTS,
        ["record_value"],
    ),
    QueryCase(connectors.sink_index_append, connectors_sql.APPENDED_DOCUMENTS),
    QueryCase(connectors.sink_index_upsert, connectors_sql.INDEXED_RECORDS),
    QueryCase(connectors.add_fields, connectors_sql.TAGGED_EVENTS),
    QueryCase(connectors.unwrap_full_document, connectors_sql.UNWRAPPED_EVENTS),
    QueryCase(connectors.value_to_key, connectors_sql.OBJECT_KEYS),
    QueryCase(connectors.extract_key_field, connectors_sql.TEXT_KEYS),
    QueryCase(connectors.exclude_fields, connectors_sql.FIELDS_WITHOUT_ID),
    QueryCase(connectors.transform_chain, connectors_sql.REKEYED_RECORDS),
    QueryCase(changes.match_operation, changes_sql.INSERTS_AND_REPLACES),
    QueryCase(changes.change_inserts, changes_sql.INSERTS),
    QueryCase(changes.change_updates, changes_sql.UPDATES),
    QueryCase(changes.change_deletes, changes_sql.DELETES),
    QueryCase(changes.change_other, changes_sql.OTHER_EVENTS),
    QueryCase(changes.change_update_fields, changes_sql.UPDATE_FIELDS, ["value_json"]),
    QueryCase(changes.merge_change_feeds, changes_sql.WATCHED_EVENTS),
    QueryCase(changes.source_change_stream, changes_sql.WATCHED_DELIVERIES),
    QueryCase(changes.stream_dedup, changes_sql.DISTINCT_EVENTS),
    QueryCase(changes.change_watcher_log_job, changes_sql.AUDIT_LOG, ["whole_event"]),
    QueryCase(changes.sink_change_log, changes_sql.AUDIT_HEADERS),
    QueryCase(state.materialize_state, state_sql.CURRENT_FIELDS, ["value_json"]),
    QueryCase(state.snapshot_merge_sales, state_sql.MERGED_SALES),
    QueryCase(state.state_as_of, state_sql.USERS_AS_OF_TIMESTAMP),
    QueryCase(state.user_version_history, state_sql.USER_VERSIONS),
    QueryCase(state.state_diff, state_sql.STATE_DIFFERENCES),
    QueryCase(state.compact_changes, state_sql.NET_CHANGES, ["payload"]),
    QueryCase(state.document_counts_over_time, state_sql.DAILY_DOCUMENT_COUNTS),
    QueryCase(
        state.stream_materialize_state, state_sql.CURRENT_DOCUMENTS, ["document"]
    ),
    QueryCase(state.stream_store_revenue, state_sql.STORE_REVENUE),
    QueryCase(state.stream_multi_collection_summary, state_sql.USER_SUMMARY),
    QueryCase(collections.collection_counts, collections_sql.COLLECTION_COUNTS),
    QueryCase(collections.filter_live, collections_sql.LIVE_SALES),
    QueryCase(collections.limit_live, collections_sql.NEXT_LIVE_BATCH),
    QueryCase(collections.scan_collection, collections_sql.ALL_USERS),
    QueryCase(collections.scan_collection_files, collections_sql.ALL_SALES),
    QueryCase(collections.normalize_users, collections_sql.TYPED_USER_RECORDS),
    QueryCase(collections.normalize_documents, collections_sql.TYPED_POSITION_RECORDS),
    QueryCase(collections.normalize_geolocations, collections_sql.NUMERIC_POSITIONS),
    QueryCase(collections.normalize_sales, collections_sql.TYPED_SALE_INSERTS),
    QueryCase(collections.validate_documents, collections_sql.RANGE_VIOLATIONS),
    QueryCase(writes.dedup_by_key, writes_sql.DISTINCT_REQUESTS),
    QueryCase(writes.apply_write_requests_job, writes_sql.SALES_AFTER_REQUESTS),
    QueryCase(writes.insert_documents, writes_sql.POSITIONS_AFTER_INSERTS),
    QueryCase(writes.update_set, writes_sql.USERS_AFTER_PATCHES),
    QueryCase(writes.soft_delete, writes_sql.POSITIONS_AFTER_SOFT_DELETES),
    QueryCase(writes.delete_by_key, writes_sql.SALES_AFTER_DELETES),
    QueryCase(writes.delete_by_user, writes_sql.DOCUMENTS_AFTER_USER_DELETES),
    QueryCase(writes.purge_soft_deleted, writes_sql.PLACES_AFTER_PURGE),
    QueryCase(indices.index_catalog, indices_sql.INDEX_CATALOG),
    QueryCase(indices.index_compaction, indices_sql.BATCH_CONTRIBUTIONS),
    QueryCase(indices.index_source_reconcile, indices_sql.SALES_INDEX_MISMATCHES),
    QueryCase(indices.infer_schema, indices_sql.INFERRED_SCHEMAS),
    QueryCase(indices.evolve_schema, indices_sql.EVOLVED_COLUMNS),
    QueryCase(indices.describe_mapping, indices_sql.INDEX_MAPPINGS),
    QueryCase(indices.schema_versions, indices_sql.SCHEMA_VERSIONS),
    QueryCase(indices.mapping_conflicts, indices_sql.TYPE_CONFLICTS),
    QueryCase(monitoring.topic_offset_audit, monitoring_sql.PARTITION_AUDIT),
    QueryCase(monitoring.change_feed_audit, monitoring_sql.FEED_AUDIT),
    QueryCase(monitoring.feed_freshness, monitoring_sql.DELIVERY_DELAYS),
    QueryCase(monitoring.stream_feed_stall_alerts, monitoring_sql.FEED_STALLS),
    QueryCase(monitoring.stream_change_rates, monitoring_sql.CHANGE_RATES),
    QueryCase(dashboards.dynamic_filter, dashboards_sql.SALES_TO_CHECK),
    QueryCase(dashboards.transform_rules, dashboards_sql.CUSTOMER_BANDS),
    QueryCase(dashboards.custom_view, dashboards_sql.BEST_STORE_WEEKS),
    QueryCase(dashboards.stream_live_dashboard, dashboards_sql.PANEL_VALUES),
    QueryCase(dashboards.multi_collection_summary, dashboards_sql.USER_SUMMARY),
    QueryCase(
        dashboards.orphan_user_references, dashboards_sql.USERS_WITHOUT_LIVE_PROFILE
    ),
    QueryCase(dashboards.score_distribution, dashboards_sql.SCORE_HISTOGRAM),
    QueryCase(dashboards.score_series, dashboards_sql.SCORE_POINTS),
    QueryCase(dashboards.stream_score_leaderboard, dashboards_sql.LEADERBOARD),
    QueryCase(dashboards.sales_dashboard_totals, dashboards_sql.DRILLDOWN_TOTALS),
    QueryCase(dashboards.top_products_by_store, dashboards_sql.TOP_PRODUCTS),
    QueryCase(dashboards.sales_by_buyer_country, dashboards_sql.SALES_BY_COUNTRY),
    QueryCase(dashboards.store_revenue_trend_fit, dashboards_sql.REVENUE_TREND_LINES),
    QueryCase(dashboards.geo_grid_density, dashboards_sql.GRID_DENSITY),
    QueryCase(dashboards.geo_hotspot_regions, dashboards_sql.HOTSPOT_REGIONS),
    QueryCase(alerts.alert_significant_change, alerts_sql.BALANCE_CHANGES),
    QueryCase(alerts.alert_trend, alerts_sql.TREND_BREAKS),
    QueryCase(alerts.stream_trend_alerts, alerts_sql.FEED_TREND_BREAKS),
    QueryCase(alerts.alert_transaction_velocity, alerts_sql.TRANSACTION_BURSTS),
    QueryCase(alerts.alert_unusual_amount, alerts_sql.UNUSUAL_AMOUNTS),
    QueryCase(alerts.alert_location_jump, alerts_sql.LOCATION_JUMPS),
    QueryCase(alerts.shared_address_groups, alerts_sql.ADDRESS_GROUPS),
    QueryCase(alerts.alert_exposure_hops, alerts_sql.EXPOSURE_HOPS),
    QueryCase(alerts.stream_price_change_alerts, alerts_sql.PRICE_CHANGES),
    QueryCase(alerts.stream_saved_filter_alerts, alerts_sql.SAVED_FILTER_MATCHES),
]
