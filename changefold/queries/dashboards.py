"""Dashboard panel queries and examples of declarative filters, rules and views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from changefold.folders import new_work_path
from changefold.operators import maps, sales, users
from changefold.operators.collections import filter_live, typed_sales, typed_users
from changefold.plans import filters, rules, views
from changefold.plans.panels import Panel
from changefold.queries.common import read_live_positions, read_live_sales
from changefold.schema import POSITIONS, SALES, USERS
from changefold.sources.streams import StreamSource
from changefold.sources.tables import read_collections, read_table, table_path
from changefold.streaming.dashboards import LiveDashboardJob, TimedPanelsJob
from changefold.streaming.scores import LeaderboardJob, ScoreSeriesJob

IS_LIVE = {"field": "is_deleted", "comparator": "eq", "value": False}

SALES_TO_CHECK = {
    "or": [
        {
            "and": [
                {"field": "price", "comparator": "gte", "value": 250},
                {
                    "field": "payment_method",
                    "comparator": "in",
                    "value": ["invoice", "deposit"],
                },
                {"field": "sale_date", "comparator": "exists"},
            ]
        },
        {
            "and": [
                {
                    "field": "store_location",
                    "comparator": "matches",
                    "value": "^[A-M][a-z]+(ton|burg|ford)",
                },
                {"not": {"field": "quantity", "comparator": "gt", "value": 2}},
            ]
        },
    ]
}

CUSTOMER_BAND_RULES = (
    {"cast": "account_balance", "to": "money"},
    {"rename": "account_balance", "to": "balance"},
    {
        "derive": "bmi",
        "as": "weight_in_kg / pow(height_in_cm / 100, 2)",
        "where": {"field": "height_in_cm", "comparator": "gt", "value": 0},
    },
    {
        "derive": "balance",
        "as": "0",
        "where": {"field": "is_active", "comparator": "eq", "value": False},
    },
    {"derive": "band", "as": "'standard'"},
    {
        "derive": "band",
        "as": "'premium'",
        "where": {"field": "balance", "comparator": "gte", "value": 5000},
    },
    {"keep": ["doc_id", "user_id", "balance", "bmi", "band"]},
)

BEST_STORE_WEEKS = {
    "name": "best_store_weeks",
    "rules": [
        {"cast": "price", "to": "money"},
        {"derive": "amount", "as": "price * quantity"},
    ],
    "filter": {"and": [IS_LIVE, {"field": "sale_date", "comparator": "exists"}]},
    "time_bucket": {"name": "week_start", "field": "sale_date", "unit": "week"},
    "dimensions": ["store_location", "payment_method"],
    "measures": [
        {"name": "n_sales", "function": "count"},
        {"name": "revenue", "function": "sum", "field": "amount"},
        {"name": "avg_quantity", "function": "avg", "field": "quantity"},
    ],
    "order": ["-revenue", "week_start", "store_location", "payment_method"],
    "limit": 100,
}

REVENUE_PANEL = {
    "collection": SALES.name,
    "view": {
        "name": "revenue",
        "rules": [{"derive": "amount", "as": "price * quantity"}],
        "dimensions": ["payment_method"],
        "measures": [{"name": "revenue", "function": "sum", "field": "amount"}],
    },
}

WATCHED_USERS_PANEL = {
    "collection": USERS.name,
    "saved_filters": True,
    "view": {
        "name": "watched_users",
        "filter": IS_LIVE,
        "dimensions": ["filter_id"],
        "measures": [
            {"name": "n_profiles", "function": "count"},
            {"name": "mean_score", "function": "avg", "field": "score"},
        ],
    },
}


def dynamic_filter(
    spark: SparkSession, data_dir: str, definition: filters.Filter = SALES_TO_CHECK
) -> DataFrame:
    """Return the sales that match a filter supplied at runtime, including soft-deleted sales."""
    matched_df = filters.dynamic_filter(
        typed_sales(read_table(spark, data_dir, SALES.table)), definition
    )
    return matched_df.select(
        "doc_id", "price", "quantity", "sale_date", "store_location", "payment_method"
    )


def transform_rules(
    spark: SparkSession,
    data_dir: str,
    definition: Sequence[rules.Rule] = CUSTOMER_BAND_RULES,
) -> DataFrame:
    """Transform the user collection with rules supplied at runtime."""
    return rules.transform_rules(read_table(spark, data_dir, USERS.table), definition)


def custom_view(
    spark: SparkSession, data_dir: str, definition: views.View = BEST_STORE_WEEKS
) -> DataFrame:
    """Build a sales view from a definition supplied at runtime and register it under its name."""
    return views.custom_view(read_table(spark, data_dir, SALES.table), definition)


def stream_live_dashboard(
    spark: SparkSession,
    data_dir: str,
    panels: Sequence[Panel] = (REVENUE_PANEL, WATCHED_USERS_PANEL),
) -> DataFrame:
    """Update the given panels from the change feed and return their current values."""
    change_feed = StreamSource.of_table(data_dir, "change_events")
    filters_path = table_path(data_dir, "filter_rules")
    job = LiveDashboardJob(
        spark, change_feed, new_work_path(spark, "dashboard"), filters_path=filters_path
    )
    job.save(*panels)
    return job.catch_up().result()


def stream_timed_panel_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply panel edits at their effective times and return the change feed aggregates per panel and edit."""
    change_feed = StreamSource.of_table(data_dir, "change_events")
    edits_path = table_path(data_dir, "dashboard_edits")
    return (
        TimedPanelsJob(
            spark,
            change_feed,
            new_work_path(spark, "timed-panels"),
            edits_path=edits_path,
        )
        .catch_up()
        .result()
    )


def multi_collection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per live user with their latest profile, latest country, sales count and revenue."""
    collection_dfs = read_collections(spark, data_dir)
    return users.build_user_summary(
        typed_users(collection_dfs[USERS.name]),
        collection_dfs[POSITIONS.name],
        typed_sales(collection_dfs[SALES.name]),
    )


def orphan_user_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with live sales or positions but no live profile. Per-user panels exclude these records."""
    collection_dfs = read_collections(spark, data_dir)
    return users.find_users_without_live_profile(
        collection_dfs[USERS.name],
        collection_dfs[POSITIONS.name],
        collection_dfs[SALES.name],
    )


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of current user scores by age band."""
    return users.compute_score_distribution(read_table(spark, data_dir, USERS.table))


def score_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score time series, with one labelled point per user document received."""
    topic_source = StreamSource.of_table(data_dir, "document_records")
    return (
        ScoreSeriesJob(spark, topic_source, new_work_path(spark, "score-series"))
        .catch_up()
        .result()
    )


def stream_score_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 current user scores."""
    topic_source = StreamSource.of_table(data_dir, "document_records")
    return (
        LeaderboardJob(spark, topic_source, new_work_path(spark, "leaderboard"))
        .catch_up()
        .result()
    )


def sales_dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cube of sales totals by day, store and payment method for drill-downs."""
    return sales.compute_drilldown_totals(read_live_sales(spark, data_dir))


def top_products_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's top five products by revenue, with their share of store revenue."""
    return sales.get_top_products_by_store(read_live_sales(spark, data_dir))


def sales_by_buyer_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily sales by the buyer's last known country as of the sale."""
    positions_df = filter_live(read_table(spark, data_dir, POSITIONS.table))
    return sales.aggregate_sales_by_buyer_country(
        read_live_sales(spark, data_dir), positions_df
    )


def store_revenue_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each store's daily revenue to show gradual growth or decline."""
    return sales.fit_revenue_trend_lines(read_live_sales(spark, data_dir))


def geo_grid_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count live positions and users per 1-degree and 10-degree grid cell for map tiles."""
    return maps.compute_grid_density(read_live_positions(spark, data_dir))


def geo_hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent high-density grid cells into hotspot regions."""
    return maps.hotspot_regions(read_live_positions(spark, data_dir))
