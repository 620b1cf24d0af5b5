"""Jobs that ingest the transaction topic into tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from changefold.functions.times import (
    to_micros,
    micros_between,
    shift_timestamp,
    utc_date,
)
from changefold.operators.enrich import enrich_location_udf
from changefold.operators.keyed import dedup_by_key, union_by_name, union_with_tag
from changefold.operators.temporal import get_time_bounds
from changefold.operators.transactions import (
    ALERT_AMOUNT,
    LARGE_AMOUNT,
    SURCHARGE_FACTOR,
    add_surcharge,
    decode_transactions,
    filter_amount,
    get_valid_records,
    get_rejected_records,
    validate_transaction_records,
)
from changefold.schema import ARRIVAL_ORDER, TRANSACTION_COLUMNS
from changefold.sinks.serving import MirrorSink, sink_alerts, sink_index_append
from changefold.sinks.tables import BatchTable, CompactingTable
from changefold.sources.streams import source_topic_stream
from changefold.streaming.dedup import stream_dedup_ordered, stream_dedup
from changefold.streaming.job import StreamingJob, stream_fanout, stream_to_files


@dataclass(kw_only=True)
class TransactionTopicJob(StreamingJob):
    """Base class for transaction topic jobs. Reads all topics in the source if ``topics`` is empty."""

    topics: Sequence[str] = ()

    def decoded(self) -> DataFrame:
        """Decode each record into a typed transaction."""
        return decode_transactions(
            source_topic_stream(self.spark, self.source, self.topics)
        )

    def kept(self, threshold: float | None) -> DataFrame:
        """Return the first transaction above the threshold for each id.

        The filter runs before deduplication so a duplicate below the threshold cannot suppress a qualifying one.
        """
        candidates = (
            self.decoded()
            if threshold is None
            else filter_amount(self.decoded(), threshold)
        )
        return stream_dedup_ordered(candidates, ["transaction_id"], ARRIVAL_ORDER)


@dataclass(kw_only=True)
class TransactionJob(TransactionTopicJob):
    """Write deduplicated large transactions with surcharge and location, plus a table of high-value alerts."""

    threshold: float = LARGE_AMOUNT
    alert_threshold: float = ALERT_AMOUNT
    surcharge_factor: float = SURCHARGE_FACTOR
    locate: Callable[[str], str | None] | None = None
    transactions_path: str | None = None
    alerts_path: str | None = None
    mirror: MirrorSink | None = None

    def __post_init__(self) -> None:
        self.transactions = CompactingTable(
            self.spark, self.transactions_path or self.path("transactions")
        )
        self.alerts = CompactingTable(
            self.spark, self.alerts_path or self.path("alerts")
        )

    def stages(self) -> dict[str, DataStreamWriter]:
        surcharged = add_surcharge(
            self.kept(self.threshold).select(*TRANSACTION_COLUMNS),
            self.surcharge_factor,
        )
        sinks = [
            lambda batch_df, batch_id: sink_index_append(
                batch_df, self.transactions, batch_id, self.mirror
            ),
            lambda batch_df, batch_id: sink_alerts(
                batch_df, self.alerts, batch_id, self.alert_threshold
            ),
        ]
        return {
            "serve": stream_fanout(enrich_location_udf(surcharged, self.locate), sinks)
        }

    def result(self) -> DataFrame:
        return self.transactions.read()


@dataclass(kw_only=True)
class TransactionIngestJob(TransactionTopicJob):
    """Ingest every record of the topic as a typed row, partitioned by arrival date."""

    def stages(self) -> dict[str, DataStreamWriter]:
        return {
            "land": stream_to_files(
                self._landed(), self.path("transactions"), ["arrival_date"]
            )
        }

    def result(self) -> DataFrame:
        schema = self._landed().schema
        return (
            self.spark.read.schema(schema)
            .parquet(self.path("transactions"))
            .select(*schema.names)
        )

    def _landed(self) -> DataFrame:
        arrival_date = utc_date(F.col("record_time")).alias("arrival_date")
        return self.decoded().select(
            "partition_no", "record_offset", arrival_date, *TRANSACTION_COLUMNS
        )


@dataclass(kw_only=True)
class QuarantineJob(TransactionTopicJob):
    """Decode valid records and quarantine invalid ones in ``rejects`` with their raw bytes and a rejection reason."""

    def __post_init__(self) -> None:
        self.transactions = CompactingTable(self.spark, self.path("transactions"))
        self.rejects = CompactingTable(self.spark, self.path("rejects"))

    def stages(self) -> dict[str, DataStreamWriter]:
        validated = validate_transaction_records(
            source_topic_stream(self.spark, self.source, self.topics)
        )
        sinks = [
            lambda batch_df, batch_id: self.transactions.append(
                get_valid_records(batch_df), batch_id
            ),
            lambda batch_df, batch_id: self.rejects.append(
                get_rejected_records(batch_df), batch_id
            ),
        ]
        return {"screen": stream_fanout(validated, sinks)}

    def result(self) -> DataFrame:
        return self.transactions.read()


@dataclass(kw_only=True)
class ExpiringDedupJob(TransactionTopicJob):
    """Deduplicate transactions by id, using ``memory`` as a TTL to keep the state bounded.

    A record that is ``memory`` or more behind the latest record time is too late to check against the state.
    It is checked against the output table instead, and dropped if a stored record with the same id is less than
    ``memory`` before or after it.
    """

    memory: timedelta = timedelta(hours=1)

    def __post_init__(self) -> None:
        self.transactions = CompactingTable(self.spark, self.path("transactions"))
        self.newest = BatchTable(self.spark, self.path("newest"))

    def stages(self) -> dict[str, DataStreamWriter]:
        records = self.decoded().dropna(subset=["transaction_id"])
        deduplicated = stream_dedup(
            records, ["transaction_id"], "record_time", self.memory
        )
        return {
            "dedup": stream_fanout(
                union_with_tag({"unseen": deduplicated, "all": records}, "kind"),
                [self._pass_on],
            )
        }

    def result(self) -> DataFrame:
        return self.transactions.read()

    def _pass_on(self, records: DataFrame, batch_id: int) -> None:
        record_time = F.col("record_time")
        high_water_mark = self.newest.read_before(batch_id)
        new_records = records.filter("kind = 'unseen'")
        if high_water_mark is not None:
            is_late = (
                record_time
                <= shift_timestamp(
                    get_time_bounds(high_water_mark, "record_time")[1], -self.memory
                )
            ).eqNullSafe(True)
            new_records = union_by_name(
                new_records.filter(~is_late),
                self._unseen_late(records.filter("kind = 'all'").filter(is_late)),
            )
        self.transactions.append(new_records.drop("kind"), batch_id)
        self.newest.replace(
            union_by_name(records, high_water_mark).agg(
                F.max(record_time).alias("record_time")
            ),
            batch_id,
        )

    def _unseen_late(self, late_records: DataFrame) -> DataFrame:
        min_time, max_time = get_time_bounds(late_records, "record_time")
        in_range = F.col("record_time").between(
            shift_timestamp(min_time, -self.memory),
            shift_timestamp(max_time, self.memory),
        )
        stored = (
            self.result()
            .filter(in_range)
            .select("transaction_id", "record_time")
            .toDF("stored_id", "stored_time")
        )
        within_ttl = F.abs(
            micros_between(F.col("stored_time"), F.col("record_time"))
        ) < to_micros(self.memory)
        unmatched = late_records.join(
            stored,
            (F.col("transaction_id") == F.col("stored_id")) & within_ttl,
            "left_anti",
        )
        return dedup_by_key(unmatched, ["transaction_id"], ARRIVAL_ORDER)
