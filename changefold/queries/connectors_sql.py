"""DuckDB reference SQL for the records and indices produced by the connector jobs and transforms."""

from changefold.queries import sql
from changefold.queries.sql import (
    EVENTS,
    FIELD_NAMES,
    ARRIVAL_ORDER_DESC,
    PREVIEW_COLUMNS,
    TOPIC_DOCUMENTS,
    IS_WATCHED,
)

_OFFSET_COLUMNS = "topic, partition_no, record_offset"
_TOPIC_AND_KEY = "concat_ws('.', db_name, coll_name) AS topic, json_object('_id', doc_id)::VARCHAR AS record_key"
_WITHOUT_ID = """* REPLACE (json_merge_patch(doc, '{"_id": null}') AS doc)"""
_WITH_TAG = """* REPLACE (CASE WHEN doc IS NOT NULL
                            THEN json_merge_patch(doc, '{"travel": "MongoDB Kafka Connector"}') END AS doc)"""

_PARSED_CHANGES_CTE = f"opened AS (SELECT *, {_TOPIC_AND_KEY}, {sql.json_object('full_document')} AS doc FROM change_events)"


def _build_version_ctes(condition: str) -> str:
    return f"""{EVENTS},
published AS (
    SELECT *, max(seq) FILTER (operation_type <> 'update') OVER so_far AS base_seq
    FROM document_events WHERE {condition}
    WINDOW so_far AS (PARTITION BY doc_no ORDER BY seq)
    QUALIFY base_seq = max(seq) FILTER (operation_type IN ('insert', 'replace')) OVER so_far
),
held AS (
    SELECT *, lead(seq, 1, 9223372036854775807) OVER (PARTITION BY doc_no, field_name ORDER BY seq) AS next_seq
    FROM field_writes
),
contents AS (
    SELECT published.seq, json_group_object(field_name, value) AS doc
    FROM published JOIN held USING (doc_no)
    WHERE held.seq BETWEEN base_seq AND published.seq AND next_seq > published.seq AND value IS NOT NULL
    GROUP BY ALL
),
versions AS (
    SELECT seq, doc_id, operation_type, {_TOPIC_AND_KEY}, coalesce(contents.doc, '{{}}'::JSON) AS doc
    FROM published LEFT JOIN contents USING (seq)
)"""


def _build_index_ctes(condition: str) -> str:
    return f"""{TOPIC_DOCUMENTS},
indexed AS (
    SELECT {_WITHOUT_ID} FROM usable WHERE {condition}
    QUALIFY row_number() OVER (PARTITION BY index_name, doc_id ORDER BY {ARRIVAL_ORDER_DESC}) = 1
)"""


PUBLISHED_VERSIONS = f"""
WITH {_build_version_ctes(IS_WATCHED)}
SELECT seq, topic, record_key, doc::VARCHAR AS record_value, {PREVIEW_COLUMNS} FROM versions
"""

LATEST_PUBLISHED_VERSIONS = f"""
WITH {_build_version_ctes(IS_WATCHED)}
SELECT topic AS index_name, doc_id, seq AS last_seq, doc::VARCHAR AS document, {PREVIEW_COLUMNS}
FROM (SELECT {_WITHOUT_ID} FROM versions QUALIFY seq = max(seq) OVER (PARTITION BY topic, doc_id))
"""

LATEST_VERSIONS_BY_USER = f"""
WITH {_build_version_ctes("true")},
keyed AS (
    SELECT seq, doc_id, doc, if(topic = 'mass.dummyuser', 'mongo.profiles', 'mongo.mass') AS index_name,
           {sql.integer("userId")} AS user_id
    FROM versions WHERE operation_type IN ('insert', 'update') AND user_id IS NOT NULL
),
winners AS (
    SELECT {_WITHOUT_ID}, count(*) OVER own AS n_records FROM keyed
    WINDOW own AS (PARTITION BY index_name, user_id) QUALIFY seq = max(seq) OVER own
)
SELECT index_name, user_id, n_records, seq, doc_id, {sql.text("travel")} AS travel, doc::VARCHAR AS document,
       {FIELD_NAMES}, {sql.number("score")} AS score, {sql.number("quantity")} AS quantity
FROM (SELECT {_WITH_TAG} FROM winners)
"""

# Union the snapshot rows into the change feed as inserts, with sequence numbers lower than any change event's.
BOOTSTRAPPED_INDICES = f"""
WITH {sql.ALL_DOCUMENTS},
copied AS (
    SELECT -9e18::BIGINT - row_number() OVER () AS seq, 'mass' AS db_name, coll_name, doc_id,
           'insert' AS operation_type, json_merge_patch('{{}}', json_object(
        'userId', user_id, 'score', {sql.finite_number("score::VARCHAR")}, 'age', age, 'heightInCm', height_in_cm,
        'weightInKg', {sql.finite_number("weight_in_kg::VARCHAR")}, 'accountBalance', account_balance,
        'transactionCount', transaction_count, 'loginAttempts', login_attempts,
        'averageSessionTimeInMinutes', {sql.finite_number("average_session_time_in_minutes::VARCHAR")},
        'isActive', is_active, 'lastLogin', {sql.iso_text("last_login")}, 'location', lon_lat, 'latitude', latitude,
        'longitude', longitude, 'city', city, 'country', country, 'productId', product_id, 'price', price,
        'quantity', quantity, 'saleDate', {sql.iso_text("sale_date")}, 'storeLocation', store_location,
        'paymentMethod', payment_method, 'timestamp', {sql.iso_text("doc_time")}, 'isUpdated', is_updated,
        'isDeleted', is_deleted, 'action', doc_action))::VARCHAR AS full_document
    FROM stored
),
whole_feed AS (FROM change_events UNION ALL BY NAME FROM copied),
{EVENTS.replace("change_events", "whole_feed")}, {sql.replay("state", IS_WATCHED)}
SELECT 'mass.' || coll_name AS index_name, doc_id, if(last_seq >= -9e18::BIGINT, last_seq, NULL) AS last_seq,
       doc::VARCHAR AS document, {PREVIEW_COLUMNS}
FROM (SELECT {_WITHOUT_ID} FROM state)
"""

RECORD_OUTCOMES = f"""
WITH {TOPIC_DOCUMENTS},
keyed AS (SELECT *, {sql.text("_id")} AS doc_id FROM parsed)
SELECT {_OFFSET_COLUMNS}, index_name,
       CASE WHEN coalesce(record_value, '') = '' THEN 'empty' WHEN doc IS NULL THEN 'not_object'
            WHEN doc_id IS NULL THEN 'no_id'
            WHEN row_number() OVER (PARTITION BY index_name, doc_id ORDER BY {ARRIVAL_ORDER_DESC}) > 1 THEN 'superseded'
            ELSE 'indexed' END AS outcome,
       doc_id, if(doc_id IS NULL, record_value, NULL) AS raw_value
FROM keyed
"""

EXISTING_INDEXED_DOCUMENTS = f"""
WITH {EVENTS}, {sql.replay("state", IS_WATCHED)}
SELECT 'mass.' || coll_name AS index_name, doc_id, last_seq FROM state
"""

COLLECTION_INDICES = f"""
WITH {_build_index_ctes("topic IN ('mass.sales', 'mass.geolocation', 'mass.dummyuser')")}
SELECT index_name, doc_id, partition_no, record_offset, doc::VARCHAR AS document, {PREVIEW_COLUMNS} FROM indexed
"""

SAMPLE_DATABASE_INDICES = f"""
WITH {_build_index_ctes("starts_with(topic, 'quickstart.')")}
SELECT index_name, doc_id, {_OFFSET_COLUMNS}, doc::VARCHAR AS document, {FIELD_NAMES} FROM indexed
"""

INDEXED_RECORDS = f"WITH {_build_index_ctes('true')} SELECT index_name, doc_id, {_OFFSET_COLUMNS} FROM indexed"

TAGGED_INSERT_INDEX = f"""
WITH {EVENTS},
inserts AS (
    SELECT seq, doc, {sql.text("_id")} AS id, {sql.text("hello")} AS topic_key FROM events
    WHERE db_name = 'quickstart' AND coll_name = 'sampleData' AND operation_type = 'insert' AND id IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY id)
)
SELECT 'quickstart.sampledata' AS index_name, id AS doc_id, seq, topic_key, {sql.text("travel")} AS travel,
       doc::VARCHAR AS document, {FIELD_NAMES}
FROM (SELECT {_WITH_TAG} FROM (SELECT {_WITHOUT_ID} FROM inserts))
"""

ALL_RECORDS = "SELECT * FROM document_records"

SALES_TOPIC_RECORDS = "SELECT * FROM document_records WHERE topic = 'mass.sales'"

RECORDS_OF_ANY_SALES_TOPIC = (
    "SELECT * FROM document_records WHERE ends_with(topic, '.sales')"
)

PUBLISHED_FULL_DOCUMENTS = f"""
WITH {_PARSED_CHANGES_CTE} SELECT seq, topic, record_key, doc::VARCHAR AS record_value FROM opened WHERE doc IS NOT NULL
"""

APPENDED_DOCUMENTS = f"WITH {TOPIC_DOCUMENTS} SELECT index_name, record_time, record_value AS document FROM objects"

TAGGED_EVENTS = f"""
WITH {_PARSED_CHANGES_CTE}
SELECT seq, operation_type, {sql.text("travel")} AS travel, {FIELD_NAMES} FROM (SELECT {_WITH_TAG} FROM opened)
"""

UNWRAPPED_EVENTS = f"WITH {_PARSED_CHANGES_CTE} SELECT seq, topic, record_key, {FIELD_NAMES} FROM opened WHERE doc IS NOT NULL"

OBJECT_KEYS = f"""
WITH {TOPIC_DOCUMENTS}
SELECT {_OFFSET_COLUMNS},
       CASE WHEN json_exists(doc, '$._id') THEN json_object('_id', doc -> '_id')::VARCHAR ELSE '{{}}' END AS record_key
FROM objects
"""

TEXT_KEYS = f"WITH {TOPIC_DOCUMENTS} SELECT {_OFFSET_COLUMNS}, doc_id AS record_key FROM objects"

FIELDS_WITHOUT_ID = f"WITH {TOPIC_DOCUMENTS} SELECT {_OFFSET_COLUMNS}, {FIELD_NAMES} FROM (SELECT {_WITHOUT_ID} FROM objects)"

REKEYED_RECORDS = f"""
WITH {TOPIC_DOCUMENTS} SELECT {_OFFSET_COLUMNS}, doc_id AS record_key, {FIELD_NAMES} FROM (SELECT {_WITHOUT_ID} FROM objects)
"""
