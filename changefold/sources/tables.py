"""Schemas and batch readers for the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from changefold.schema import COLLECTIONS
from changefold.session import prepare_session

_STAMP_SCHEMA = (
    "doc_time timestamp, is_updated boolean, is_deleted boolean, doc_action string"
)
_TEXT_RECORD_SCHEMA = """
    record_offset bigint, partition_no bigint, topic string, record_key string, record_value string,
    record_time timestamp"""

SCHEMAS = {
    "change_events": """
        seq bigint, db_name string, coll_name string, operation_type string, doc_id string,
        full_document string, update_description struct<updated_fields: string, removed_fields: array<string>>,
        event_time timestamp, received_at timestamp""",
    "transaction_records": """
        record_offset bigint, partition_no bigint, topic string, record_key binary, record_value binary,
        record_time timestamp""",
    "document_records": _TEXT_RECORD_SCHEMA,
    "change_envelopes": _TEXT_RECORD_SCHEMA,
    "transaction_docs": """
        doc_id string, transaction_id string, user_id string, transaction_amount double, ip_address string,
        transaction_time timestamp""",
    "user_docs": f"""
        doc_id string, user_id bigint, score double, age bigint, height_in_cm bigint, weight_in_kg double,
        account_balance string, transaction_count bigint, login_attempts bigint,
        average_session_time_in_minutes double, is_active boolean, last_login timestamp, {_STAMP_SCHEMA}""",
    "geo_docs": f"""
        doc_id string, user_id bigint, lon_lat array<string>, latitude string, longitude string, city string,
        country string, is_active boolean, {_STAMP_SCHEMA}""",
    "sale_docs": f"""
        doc_id string, product_id bigint, user_id bigint, price string, quantity bigint, sale_date timestamp,
        store_location string, payment_method string, {_STAMP_SCHEMA}""",
    "write_requests": """
        request_id bigint, coll_name string, request_type string, doc_id string, user_id bigint,
        request_body string, requested_at timestamp""",
    "export_lines": "line_id bigint, coll_name string, line_text string",
    "ip_ranges": "range_id bigint, first_address bigint, last_address bigint, place_name string",
    "filter_rules": """
        condition_id bigint, filter_id bigint, coll_name string, field_name string, comparator string,
        operand string""",
    "dashboard_edits": """
        edit_id bigint, panel_id bigint, edited_at timestamp, coll_name string,
        conditions array<struct<field_name: string, comparator: string, operand: string>>,
        rules array<struct<field_name: string, rule_type: string, operand: string>>,
        group_field string, measure_field string""",
}

# Preserve microsecond precision in JSON files and make their timestamps independent of the session time zone.
LOSSLESS_FILE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def scan_collection(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
) -> DataFrame:
    """Read all documents from a file or directory with an explicit schema."""
    return prepare_session(spark).read.load(
        path, file_format, schema, **LOSSLESS_FILE_OPTIONS
    )


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a stored table, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a stored table with its declared schema."""
    return scan_collection(spark, table_path(data_dir, name), SCHEMAS[name])


def read_collections(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the snapshots of all collections, keyed by collection name."""
    return {
        collection.name: read_table(spark, data_dir, collection.table)
        for collection in COLLECTIONS
    }
