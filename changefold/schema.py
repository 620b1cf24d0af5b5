"""Data model: document store collections, their fields, and feed and topic schemas."""

from __future__ import annotations

from dataclasses import dataclass

from changefold.functions.documents import (
    Field,
    as_boolean,
    as_double,
    as_identifier,
    as_instant,
    as_long,
    as_money,
    as_number,
    as_numeric_text,
    as_text,
    as_text_list,
)

DATABASE = "mass"

DOCUMENT_KEY = ("db_name", "coll_name", "doc_id")
# DOCUMENT_KEY reordered for grouping and sorting, which are fastest with the highest-cardinality column first.
DOCUMENT_SORT_KEY = ("doc_id", "coll_name", "db_name")
ARRIVAL_ORDER = ("record_time", "partition_no", "record_offset")
CROSS_TOPIC_ORDER = (*ARRIVAL_ORDER, "topic")

ID_FIELD = Field("doc_id", "_id", as_text)
USER_TEXT_FIELD = Field("user_id", "userId", as_identifier)

TRANSACTION_FIELDS = (
    Field("transaction_id", "transactionId", as_identifier),
    USER_TEXT_FIELD,
    Field("transaction_amount", "transactionAmount", as_number),
    Field("ip_address", "ipAddress", as_identifier),
    Field("transaction_time", "timestamp", as_instant),
)
TRANSACTION_COLUMNS = tuple(field.column for field in TRANSACTION_FIELDS)

# Audit fields set on a document by every write to a collection.
STAMP_FIELDS = (
    Field("doc_time", "timestamp", as_instant),
    Field("is_updated", "isUpdated", as_boolean),
    Field("is_deleted", "isDeleted", as_boolean),
    Field("doc_action", "action", as_text),
)


@dataclass(frozen=True)
class Collection:
    """A document store collection, its snapshot table and its known fields."""

    name: str
    table: str
    fields: tuple[Field, ...]

    def pick(self, *columns: str) -> list[Field]:
        """Return the fields for the given columns, in the order requested."""
        fields_by_column = {field.column: field for field in self.fields}
        return [fields_by_column[column] for column in columns]

    @property
    def stored_fields(self) -> list[Field]:
        """The fields as stored in the table. Money fields stay strings to preserve unparseable amounts."""
        return [
            f._replace(read=as_numeric_text) if f.read is as_money else f
            for f in self.fields
        ]


USERS = Collection(
    "dummyuser",
    "user_docs",
    (
        Field("user_id", "userId", as_long),
        Field("score", "score", as_double),
        Field("age", "age", as_long),
        Field("height_in_cm", "heightInCm", as_long),
        Field("weight_in_kg", "weightInKg", as_double),
        Field("account_balance", "accountBalance", as_money),
        Field("transaction_count", "transactionCount", as_long),
        Field("login_attempts", "loginAttempts", as_long),
        Field(
            "average_session_time_in_minutes", "averageSessionTimeInMinutes", as_double
        ),
        Field("is_active", "isActive", as_boolean),
        Field("last_login", "lastLogin", as_instant),
        *STAMP_FIELDS,
    ),
)

POSITIONS = Collection(
    "geolocation",
    "geo_docs",
    (
        Field("user_id", "userId", as_long),
        Field("lon_lat", "location", as_text_list),
        Field("latitude", "latitude", as_numeric_text),
        Field("longitude", "longitude", as_numeric_text),
        Field("city", "city", as_text),
        Field("country", "country", as_text),
        Field("is_active", "isActive", as_boolean),
        *STAMP_FIELDS,
    ),
)

SALES = Collection(
    "sales",
    "sale_docs",
    (
        Field("product_id", "productId", as_long),
        Field("user_id", "userId", as_long),
        Field("price", "price", as_money),
        Field("quantity", "quantity", as_long),
        Field("sale_date", "saleDate", as_instant),
        Field("store_location", "storeLocation", as_text),
        Field("payment_method", "paymentMethod", as_text),
        *STAMP_FIELDS,
    ),
)

COLLECTIONS = (USERS, POSITIONS, SALES)
COLLECTION_NAMES = tuple(collection.name for collection in COLLECTIONS)
