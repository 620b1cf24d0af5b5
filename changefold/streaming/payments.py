"""Streaming job that reconciles sales with payments."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from changefold.functions.times import shift_timestamp
from changefold.operators.keyed import union_by_name
from changefold.operators.payments import (
    PAYMENT_JOIN_KEY,
    count_payments,
    payments,
    extract_sales_due,
)
from changefold.operators.temporal import get_time_bounds
from changefold.schema import ARRIVAL_ORDER, DATABASE, SALES
from changefold.sinks.tables import KeyedTable
from changefold.sources.streams import StreamSource, source_change_stream
from changefold.streaming.dedup import stream_dedup_ordered
from changefold.streaming.job import stream_fanout
from changefold.streaming.transactions import TransactionTopicJob

_SALE_COLUMNS = ["seq", "doc_id", "event_time", *PAYMENT_JOIN_KEY]


@dataclass(kw_only=True)
class PaymentMatchJob(TransactionTopicJob):
    """Maintain a payment count for each inserted sale to detect unpaid sales and duplicate payments.

    ``source`` is the transaction topic and ``changes`` is the change feed. Either side may arrive arbitrarily late:
    each batch recomputes the counts for new sales and for stored sales that could match its new payments.
    """

    changes: StreamSource
    database: str = DATABASE
    patience: timedelta = timedelta(minutes=15)

    def __post_init__(self) -> None:
        self.payments, self.matches = (
            KeyedTable(
                self.spark,
                self.path(name),
                [*PAYMENT_JOIN_KEY, id_column],
                lookup_by=PAYMENT_JOIN_KEY,
            )
            for name, id_column in (("payments", "transaction_id"), ("matches", "seq"))
        )

    def stages(self) -> dict[str, DataStreamWriter]:
        sales = extract_sales_due(
            source_change_stream(self.spark, self.changes, self.database, [SALES.name])
        )
        events = union_by_name(sales, self.decoded().drop("ip_address"))
        return {
            "match": stream_fanout(
                stream_dedup_ordered(events, ["seq", "transaction_id"], ARRIVAL_ORDER),
                [self._match],
            )
        }

    def result(self) -> DataFrame:
        return self.matches.read().drop("event_time")

    def _match(self, batch_df: DataFrame, batch_id: int) -> None:
        is_sale = F.col("seq").isNotNull()
        new_payments = payments(batch_df.filter(~is_sale))
        self.payments.upsert(new_payments, batch_id)

        min_payment_time, _ = get_time_bounds(batch_df, "transaction_time")
        sale_time_filter = F.col("event_time") >= shift_timestamp(
            min_payment_time, -self.patience
        )
        candidate_sales = self.matches.lookup(
            new_payments.select(*PAYMENT_JOIN_KEY),
            before=batch_id,
            within=sale_time_filter,
        )
        sales = union_by_name(batch_df.filter(is_sale), candidate_sales).select(
            *_SALE_COLUMNS
        )

        min_sale_time, _ = get_time_bounds(sales, "event_time")
        payment_time_filter = F.col("transaction_time") >= min_sale_time
        stored_payments = self.payments.lookup(
            sales.select(*PAYMENT_JOIN_KEY), before=batch_id, within=payment_time_filter
        )
        self.matches.upsert(
            count_payments(
                sales, union_by_name(new_payments, stored_payments), self.patience
            ),
            batch_id,
        )
