"""Micro-batch sinks for streaming jobs: topics, indices and alert tables.

Each ``sink_*`` function is idempotent: it writes nothing and returns ``False`` if the batch is already committed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefold.functions.documents import parse_document
from changefold.operators.indices import INDEX_KEY, index_name
from changefold.operators.keyed import (
    row_weight,
    repartition_latest_by_key,
    union_by_name,
    weighted_count,
)
from changefold.operators.records import (
    encode_records,
    parse_record_documents,
    with_record_document,
)
from changefold.operators.transactions import ALERT_AMOUNT, alert_high_value
from changefold.plans.chains import (
    INDEX_BY_ID_STEPS,
    Step,
    preserves_records_and_keys,
    transform_chain,
)
from changefold.schema import CROSS_TOPIC_ORDER, ID_FIELD
from changefold.sinks.tables import BatchTable, KeyedTable

PUBLISHED_RECORD_SCHEMA = "seq bigint, revision bigint, source_id string, topic string, record_key string, record_value string"

_ORDER_COLUMN_TYPES = {
    "seq": "bigint",
    "revision": "bigint",
    "record_time": "timestamp",
    "partition_no": "bigint",
    "record_offset": "bigint",
    "topic": "string",
}


@dataclass(frozen=True)
class MirrorSink:
    """An external system, such as a broker or a search engine, that receives a copy of every batch.

    ``format`` and ``options`` configure its Spark connector. A batch is committed only after the mirror write
    succeeds, so delivery is at least once.
    """

    format: str
    options: Mapping[str, str] = field(default_factory=dict)

    def send(self, df: DataFrame) -> None:
        """Write a DataFrame through the connector, directly from the executors."""
        df.write.save(format=self.format, mode="append", **self.options)


def topic_table(spark: SparkSession, path: str) -> BatchTable:
    """Return the table of published records, partitioned by topic."""
    return BatchTable(spark, path, partition_by=["topic"])


def index_table(spark: SparkSession, path: str, order: Sequence[str]) -> KeyedTable:
    """Return a table partitioned by index name that keeps each document's latest record by ``order``."""
    order_schema = ", ".join(
        f"{column} {_ORDER_COLUMN_TYPES[column]}" for column in order
    )
    schema = f"index_name string, doc_id string, {order_schema}, topic_key string, document string"
    return KeyedTable(
        spark, path, INDEX_KEY, order, partition_by=["index_name"], blank_schema=schema
    )


def sink_topic_publish(
    records: DataFrame,
    topics: BatchTable,
    batch_id: int,
    mirror: MirrorSink | None = None,
    unkeyed_table: BatchTable | None = None,
) -> bool:
    """Publish encoded records to their ``topic``, with the document ID as ``source_id``.

    A record's ``revision`` is its batch ID; for the same ``seq``, a higher revision supersedes a lower one.
    The mirror receives Kafka messages, which may arrive out of order, so both values are included in the headers.
    If ``unkeyed_table`` is given, records with a null key are routed there instead of to a topic and the mirror.
    """
    send_to_mirror = mirror and (
        lambda batch_df: mirror.send(_to_kafka_messages(batch_df))
    )
    revision = F.lit(batch_id).cast("bigint").alias("revision")
    source_id = F.col("doc_id").alias("source_id")
    output_df = records.select(
        "seq", revision, source_id, "topic", "record_key", "record_value"
    )
    if unkeyed_table is None:
        return topics.append(output_df, batch_id, send_to_mirror)
    has_key = F.col("record_key").isNotNull()
    return topics.append_where(
        output_df,
        has_key,
        lambda df: unkeyed_table.append(df, batch_id),
        batch_id,
        send_to_mirror,
    )


def sink_index_append(
    df: DataFrame, index: BatchTable, batch_id: int, mirror: MirrorSink | None = None
) -> bool:
    """Append every row to an index as a new document without an ID."""
    return index.append(df, batch_id, mirror and mirror.send)


def sink_index_upsert(
    records: DataFrame,
    indices: KeyedTable,
    batch_id: int,
    chain: Sequence[Step] = INDEX_BY_ID_STEPS,
    mirror: MirrorSink | None = None,
    tombstones: bool = False,
) -> bool:
    """Upsert topic records into their indices using the key produced by the transform chain.

    Records that are not JSON objects or have no key after the chain are skipped and delete nothing. If ``tombstones``
    is enabled, however, a record with a null value deletes the document whose ``_id`` is in its key. The mirror
    receives only documents that become the latest version, so a late record never overwrites a newer one there.

    The batch size is estimated first, so a large batch is sorted and written by more tasks rather than larger ones.
    """
    batch_weight = weighted_count(records, row_weight("record_value"))
    records = records.withColumn("topic_key", F.col("record_key").cast("string"))
    has_final_keys = preserves_records_and_keys(chain) and not tombstones
    if has_final_keys:
        # Deduplicate early so superseded records are only validated as JSON objects, not transformed and encoded.
        valid_df = (
            parse_record_documents(records, only=[ID_FIELD.name])
            .drop("document")
            .withColumn("_index", index_name())
        )
        records = repartition_latest_by_key(
            valid_df, ["topic_key", "_index"], indices.order, batch_weight
        )
    writes = encode_records(transform_chain(parse_record_documents(records), chain))
    if tombstones:
        deleted_id = ID_FIELD.of(parse_document(F.col("topic_key")))
        writes = union_by_name(
            writes,
            records.filter(F.col("record_value").isNull()).withColumn(
                "record_key", deleted_id
            ),
        )
    entries = writes.dropna(subset=["record_key"]).select(
        index_name(),
        F.col("record_key").cast("string").alias("doc_id"),
        *indices.order,
        "topic_key",
        F.col("record_value").cast("string").alias("document"),
    )
    latest_df = (
        entries
        if has_final_keys
        else repartition_latest_by_key(entries, INDEX_KEY, indices.order, batch_weight)
    )
    return indices.upsert(
        latest_df,
        batch_id,
        remove_if=F.col("document").isNull(),
        before_commit=mirror and mirror.send,
    )


def validate_index_records(
    records: DataFrame, chain: Sequence[Step] = INDEX_BY_ID_STEPS
) -> DataFrame:
    """Return every record with its ``index_name`` and ``doc_id``, or the ``reason`` ``sink_index_upsert`` skips it.

    The reason is ``empty``, ``not_object`` or ``no_id``. The chain must not filter out any records.
    """
    reason = (
        F.when(F.zeroifnull(F.length("record_value")) == 0, "empty")
        .when(F.col("document").isNull(), "not_object")
        .when(F.col("record_key").isNull(), "no_id")
    )
    keyed_df = transform_chain(with_record_document(records), chain)
    validated_df = encode_records(
        keyed_df.withColumns({"reason": reason, "raw_value": F.col("record_value")})
    )
    return validated_df.select(
        *CROSS_TOPIC_ORDER,
        index_name(),
        F.col("record_key").alias("doc_id"),
        "reason",
        "raw_value",
    )


def sink_alerts(
    transactions: DataFrame,
    alerts: BatchTable,
    batch_id: int,
    threshold: float = ALERT_AMOUNT,
) -> bool:
    """Append a batch's high-value transactions to the alert table."""
    return alerts.append(alert_high_value(transactions, threshold), batch_id)


def _to_kafka_messages(records: DataFrame) -> DataFrame:
    headers = [
        F.struct(
            F.lit(name).alias("key"),
            F.col(name).cast("string").cast("binary").alias("value"),
        )
        for name in ("seq", "revision")
    ]
    key = F.col("record_key").alias("key")
    value = F.col("record_value").alias("value")
    return records.select("topic", key, value, F.array(*headers).alias("headers"))
