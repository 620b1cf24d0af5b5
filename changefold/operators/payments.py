"""Reconciliation of sales against payment transactions."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changefold.functions.documents import get_source_names, extract_fields
from changefold.functions.numbers import MONEY_TOTAL_TYPE
from changefold.functions.times import shift_timestamp
from changefold.operators.changes import match_operation, with_payload
from changefold.operators.collections import sale_amount
from changefold.operators.keyed import lookup_join
from changefold.operators.temporal import add_trailing_aggregates
from changefold.schema import SALES, USER_TEXT_FIELD

PAYMENT_JOIN_KEY = ["user_id", "amount_due"]

_HALF_CENT = Decimal("0.005")


def extract_sales_due(sale_changes: DataFrame) -> DataFrame:
    """Return each sale insert with its string ``user_id`` and its ``amount_due``; unparseable values are null."""
    fields = [USER_TEXT_FIELD, *SALES.pick("price", "quantity")]
    inserts = with_payload(
        match_operation(sale_changes, ["insert"]), only=get_source_names(fields)
    )
    sales = inserts.select(
        "seq", "doc_id", "event_time", *extract_fields(F.col("payload"), fields)
    )
    return sales.withColumn("amount_due", sale_amount()).drop("price", "quantity")


def payments(transactions: DataFrame) -> DataFrame:
    """Explode each transaction into one row per ``amount_due`` within half a cent (two if exactly halfway)."""
    amount = F.col("transaction_amount").try_cast("decimal(36,12)")
    min_due = F.ceil(amount - _HALF_CENT, F.lit(2))
    max_due = F.floor(amount + _HALF_CENT, F.lit(2))
    amounts_due = F.array_distinct(
        F.array(min_due.cast(MONEY_TOTAL_TYPE), max_due.cast(MONEY_TOTAL_TYPE))
    )
    candidates = transactions.select(
        "transaction_id",
        "transaction_time",
        "user_id",
        F.explode(amounts_due).alias("amount_due"),
    )
    return candidates.dropna(subset=["transaction_time", *PAYMENT_JOIN_KEY])


def count_payments(
    sales: DataFrame, candidate_payments: DataFrame, max_delay: timedelta
) -> DataFrame:
    """Add ``n_payments`` and ``first_paid_at`` for matching payments up to ``max_delay`` after each sale, inclusive."""
    transaction_time = F.col("transaction_time")
    sales_with_payments = add_trailing_aggregates(
        sales,
        lookup_join(
            candidate_payments,
            sales.select(*PAYMENT_JOIN_KEY).distinct(),
            PAYMENT_JOIN_KEY,
            "left_semi",
        ),
        PAYMENT_JOIN_KEY,
        until=shift_timestamp(F.col("event_time"), max_delay),
        point_time=transaction_time,
        span=max_delay + timedelta(microseconds=1),
        totals={
            "n_payments": ("sum", F.lit(1)),
            "first_paid_at": ("min", transaction_time),
        },
    )
    return sales_with_payments.fillna(0, subset=["n_payments"])
