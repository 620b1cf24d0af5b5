"""Builders for small test inputs."""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from changefold.sources.streams import StreamSource
from changefold.sources.tables import SCHEMAS
from tests.awkward_tables import START, write_table


def at_minute(minutes: float) -> datetime:
    """Return the timestamp that is the given number of minutes after ``START``."""
    return START + timedelta(minutes=minutes)


def make_dataframe(
    spark: SparkSession, schema: str, rows: Sequence[tuple | dict]
) -> DataFrame:
    """Build a DataFrame from tuples or dicts. ``schema`` is a DDL string or the name of a stored table."""
    struct = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_event(
    seq: int,
    operation: str,
    doc_id: str | None,
    payload: dict | None = None,
    removed=(),
    **overrides,
) -> dict:
    """Build a change event. It belongs to the sales collection unless ``overrides`` specifies another."""
    payload_json = None if payload is None else json.dumps(payload)
    is_update = operation == "update"
    return {
        "seq": seq,
        "db_name": "mass",
        "coll_name": "sales",
        "operation_type": operation,
        "doc_id": doc_id,
        "full_document": None if is_update else payload_json,
        "update_description": (
            {"updated_fields": payload_json, "removed_fields": list(removed)}
            if is_update
            else None
        ),
        "event_time": at_minute(seq),
        "received_at": at_minute(seq),
        **overrides,
    }


def make_record(
    offset: int,
    value: dict | str | bytes | None,
    topic: str = "mass.sales",
    **overrides,
) -> dict:
    """Build a topic record that arrives ``offset`` minutes after ``START``."""
    serialized = json.dumps(value) if isinstance(value, dict) else value
    metadata = {
        "topic": topic,
        "partition_no": 0,
        "record_offset": offset,
        "record_time": at_minute(offset),
    }
    return {**metadata, "record_value": serialized, **overrides}


def make_transaction(
    offset: int,
    transaction_id: str | None,
    amount: object,
    minute: float = 0,
    user_id: str = "u",
) -> dict:
    """Build a record for the transactions topic."""
    value = {
        "transactionId": transaction_id,
        "userId": user_id,
        "transactionAmount": amount,
    }
    return make_record(
        offset,
        {**value, "timestamp": at_minute(minute).isoformat()},
        topic="transactions",
    )


def make_request(
    request_id: int,
    request_type: str,
    doc_id: str | None,
    body: dict | str | None = None,
) -> dict:
    """Build a write request for the sales collection."""
    return {
        "request_id": request_id,
        "coll_name": "sales",
        "request_type": request_type,
        "doc_id": doc_id,
        "request_body": json.dumps(body) if isinstance(body, dict) else body,
        "requested_at": at_minute(request_id),
    }


class Inbox:
    """An input directory that a test writes rows to and a job reads as a stream."""

    def __init__(self, folder: Path, table: str):
        self.folder = folder / f"inbox-{table}"
        self.folder.mkdir()
        self.table = table
        self.source = StreamSource(str(self.folder), schema=table)

    def deliver(self, *rows: dict) -> None:
        """Write the rows as one file, staged under a hidden name so a running job cannot read a partial file."""
        staging_path = self.folder / "_writing"
        write_table(list(rows), self.table, staging_path)
        staging_path.rename(self.folder / f"{len(list(self.folder.iterdir()))}.parquet")
