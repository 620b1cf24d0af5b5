"""DuckDB reference SQL for document state rebuilt from the change feed and the reports derived from it."""

from changefold.queries import sql
from changefold.queries.sql import (
    EVENTS,
    PREVIEW_COLUMNS,
    SALE_AMOUNT,
    IS_WATCHED,
    replay,
)

_USERS_FILTER = "db_name = 'mass' AND coll_name = 'dummyuser'"
_SALES_FILTER = "db_name = 'mass' AND coll_name = 'sales'"
_PRICE = sql.money(sql.scalar("price"))
_PROFILE_COLUMNS = f"""{sql.integer("userId")} AS user_id, {sql.finite_number(sql.scalar("score"))} AS score,
       {sql.money(sql.scalar("accountBalance"))} AS account_balance,
       {sql.boolean("isActive")} AS is_active, {sql.boolean("isDeleted")} AS is_deleted"""

CURRENT_FIELDS = f"""
WITH {EVENTS}, {replay("state")}
SELECT db_name, coll_name, doc_id, field_name, seq AS set_seq, {sql.value_columns("value")} FROM state_fields
"""

CURRENT_DOCUMENTS = f"""
WITH {EVENTS}, {replay("state")}
SELECT db_name, coll_name, doc_id, last_seq, doc::VARCHAR AS document, {PREVIEW_COLUMNS} FROM state
"""

# Snapshot rows are replayed as inserts ordered before all change events.
MERGED_SALES = f"""
WITH change_events AS (
    SELECT * FROM main.change_events
    UNION ALL BY NAME
    SELECT -row_number() OVER (ORDER BY doc_id) AS seq, 'mass' AS db_name, 'sales' AS coll_name,
           'insert' AS operation_type, doc_id,
           json_object('productId', product_id, 'userId', user_id, 'price', price, 'quantity', quantity,
                       'saleDate', strftime(sale_date AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f'),
                       'storeLocation', store_location, 'paymentMethod', payment_method,
                       'isDeleted', is_deleted)::VARCHAR AS full_document
    FROM sale_docs
), {EVENTS}, {replay("state", _SALES_FILTER)}
SELECT doc_id, {sql.integer("productId")} AS product_id, {sql.integer("userId")} AS user_id, {_PRICE} AS price,
       {sql.integer("quantity")} AS quantity, {sql.timestamp("saleDate")} AS sale_date,
       {sql.text("storeLocation")} AS store_location, {sql.text("paymentMethod")} AS payment_method,
       {sql.boolean("isDeleted")} AS is_deleted, if(last_seq < 0, NULL, last_seq) AS last_seq
FROM state
"""

USERS_AS_OF_TIMESTAMP = f"""
WITH {EVENTS}, {replay("state", f"{_USERS_FILTER} AND event_time <= TIMESTAMPTZ '2025-03-08 00:00:00Z'")}
SELECT doc_id, last_seq, {_PROFILE_COLUMNS} FROM state
"""

USER_VERSIONS = f"""
WITH {EVENTS},
versions AS (
    SELECT doc_no, doc_id, seq, event_time AS valid_from, lead(event_time) OVER so_far AS valid_to,
           max(seq) FILTER (operation_type <> 'update') OVER so_far AS base_seq
    FROM document_events WHERE {_USERS_FILTER}
    WINDOW so_far AS (PARTITION BY doc_no ORDER BY seq)
    QUALIFY base_seq = max(seq) FILTER (operation_type IN ('insert', 'replace')) OVER so_far
),
wanted AS (
    SELECT *, unnest(['userId', 'score', 'accountBalance', 'isActive', 'isDeleted']) AS field_name FROM versions
),
contents AS (
    SELECT wanted.seq, json_group_object(field_name, value) AS doc
    FROM wanted ASOF JOIN field_writes USING (doc_no, field_name, seq)
    WHERE field_writes.seq >= base_seq GROUP BY ALL
)
SELECT doc_id, row_number() OVER (PARTITION BY doc_id ORDER BY seq) AS version, seq, valid_from, valid_to, {_PROFILE_COLUMNS}
FROM versions LEFT JOIN contents USING (seq)
"""

STATE_DIFFERENCES = f"""
WITH {EVENTS},
{replay("earlier", "event_time < TIMESTAMPTZ '2025-03-05 00:00:00Z'")},
{replay("later", "event_time < TIMESTAMPTZ '2025-03-12 00:00:00Z'")},
leaves AS (
    SELECT doc_no, field_name, node.fullkey, {sql.json_type("node.value")} AS kind,
           if(kind = 'number', try_cast(node.atom AS DOUBLE)::VARCHAR, node.atom::VARCHAR) AS leaf
    FROM (SELECT * FROM earlier_fields UNION ALL SELECT * FROM later_fields) AS field, json_tree(field.value) AS node
),
differing AS (
    SELECT doc_no, {sql.name_list("list(DISTINCT field_name)")} AS names
    FROM (SELECT doc_no, field_name FROM leaves GROUP BY doc_no, field_name, fullkey, kind, leaf HAVING count(*) = 1)
    GROUP BY doc_no
),
compared AS (
    SELECT doc_no, db_name, coll_name, doc_id, if(count(*) = 2, 'changed', min(side)) AS status
    FROM (SELECT *, 'removed' AS side FROM earlier_spans UNION ALL SELECT *, 'added' FROM later_spans) GROUP BY ALL
)
SELECT db_name, coll_name, doc_id, status, if(status = 'changed', names, NULL) AS changed_fields
FROM compared LEFT JOIN differing USING (doc_no) WHERE status <> 'changed' OR names IS NOT NULL
"""

NET_CHANGES = f"""
WITH {EVENTS},
spans AS (
    SELECT doc_no, db_name, coll_name, doc_id, count(*) AS n_events, max(seq) AS last_seq,
           coalesce(max(seq) FILTER (operation_type <> 'update'), min(seq)) AS base_seq,
           replace(coalesce(arg_max(operation_type, seq) FILTER (operation_type <> 'update'), 'update'),
                   'insert', 'replace') AS net_operation
    FROM document_events GROUP BY ALL
),
last_writes AS (
    SELECT * FROM spans JOIN field_writes USING (doc_no) WHERE seq >= base_seq AND net_operation <> 'delete'
    QUALIFY seq = max(seq) OVER (PARTITION BY doc_no, field_name)
),
payloads AS (
    SELECT doc_no, json_group_object(field_name, value) AS doc FROM last_writes WHERE value IS NOT NULL GROUP BY doc_no
),
removals AS (
    SELECT doc_no, list(field_name) AS names FROM last_writes WHERE value IS NULL AND net_operation = 'update'
    GROUP BY doc_no
)
SELECT db_name, coll_name, doc_id, net_operation, n_events, last_seq, coalesce(doc::VARCHAR, '{{}}') AS payload,
       coalesce({sql.name_list("json_keys(doc)")}, '') AS set_fields,
       coalesce({sql.name_list("names")}, '') AS removed_fields,
       {sql.number("score")} AS score, {sql.number("quantity")} AS quantity
FROM spans LEFT JOIN payloads USING (doc_no) LEFT JOIN removals USING (doc_no)
"""

DAILY_DOCUMENT_COUNTS = f"""
WITH {EVENTS},
days AS (SELECT DISTINCT db_name, coll_name, {sql.utc_date("event_time")} AS event_date FROM change_events),
flagged AS (
    SELECT event.*, field_name IS NOT NULL OR operation_type <> 'update' AS decides,
           coalesce(value::VARCHAR, '') AS flag
    FROM document_events AS event LEFT JOIN field_writes ON event.seq = field_writes.seq AND field_name = 'isDeleted'
),
states AS (
    SELECT days.*, doc_no, arg_max(operation_type, seq) FILTER (operation_type <> 'update') <> 'delete' AS present,
           arg_max(flag, seq) FILTER (decides) AS last_flag
    FROM days LEFT JOIN flagged
      ON days.db_name = flagged.db_name AND days.coll_name IS NOT DISTINCT FROM flagged.coll_name
     AND {sql.utc_date("event_time")} <= event_date
    GROUP BY ALL
)
SELECT db_name, coll_name, event_date, count(*) FILTER (present) AS n_documents,
       count(*) FILTER (present AND last_flag = 'false') AS n_live,
       count(*) FILTER (present AND last_flag = 'true') AS n_soft_deleted
FROM states GROUP BY ALL
"""

STORE_REVENUE = f"""
WITH {EVENTS}, {replay("state", _SALES_FILTER)}
SELECT {sql.text("storeLocation")} AS store_location, count(*) AS n_sales,
       coalesce(sum({sql.integer("quantity")}), 0)::BIGINT AS units, {sql.total(SALE_AMOUNT)} AS revenue
FROM state WHERE NOT {sql.boolean("isDeleted")} GROUP BY ALL
"""

USER_SUMMARY = f"""
WITH {EVENTS}, {replay("state", IS_WATCHED)}
SELECT {sql.integer("userId")} AS user_id,
       last({sql.finite_number(sql.scalar("score"))} ORDER BY last_seq) FILTER (coll_name = 'dummyuser') AS score,
       last({sql.text("country")} ORDER BY last_seq) FILTER (coll_name = 'geolocation') AS country,
       count(*) FILTER (coll_name = 'sales') AS n_sales,
       {sql.total(f"if(coll_name = 'sales', {SALE_AMOUNT}, NULL)")} AS revenue
FROM state WHERE NOT {sql.boolean("isDeleted")} AND user_id IS NOT NULL
GROUP BY user_id HAVING bool_or(coll_name = 'dummyuser')
"""
