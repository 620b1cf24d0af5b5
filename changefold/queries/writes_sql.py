"""DuckDB SQL queries for the state of the collections after write requests are applied."""

from changefold.queries import sql
from changefold.queries.sql import ALL_DOCUMENTS, TYPED_COLLECTIONS

_REQUESTS_CTE = f"requests AS (SELECT DISTINCT *, {sql.json_object('request_body')} AS doc FROM write_requests)"
_PRICE = sql.money(sql.scalar("price"))
_BALANCE = sql.money(sql.scalar("accountBalance"))


def _column_after_step(column: str, field_name: str, value_expr: str) -> str:
    sets_field = f"request_type = 'insert' OR (request_type = 'update' AND json_exists(doc, '$.{field_name}'))"
    return f"if({sets_field}, {value_expr}, walk.{column})"


def _column_after_patches(column: str, field_name: str, value_expr: str) -> str:
    patch_values = f"list({value_expr} ORDER BY request_id) FILTER (json_exists(doc, '$.{field_name}'))"
    return f"coalesce({patch_values}, [any_value({column})])[-1]"


DISTINCT_REQUESTS = "SELECT DISTINCT * FROM write_requests"

# Replay each document's requests in order. Values carried while a document is absent never reach the output.
SALES_AFTER_REQUESTS = f"""
WITH RECURSIVE {TYPED_COLLECTIONS}, {_REQUESTS_CTE},
steps AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY request_id) AS step FROM requests
    WHERE coll_name = 'sales' AND doc_id IS NOT NULL
      AND (request_type IN ('soft_delete', 'delete') OR (request_type IN ('insert', 'update') AND doc IS NOT NULL))
),
walk AS (
    SELECT 0::BIGINT AS step, sales.doc_id IS NOT NULL AS present, doc_id, user_id, product_id, price, quantity,
           doc_time, is_updated, is_deleted, doc_action
    FROM sales FULL JOIN (SELECT DISTINCT doc_id FROM steps) USING (doc_id)
    UNION ALL
    SELECT steps.step, request_type = 'insert' OR (present AND request_type <> 'delete'), walk.doc_id,
           {_column_after_step("user_id", "userId", sql.integer("userId"))},
           {_column_after_step("product_id", "productId", sql.integer("productId"))},
           {_column_after_step("price", "price", _PRICE)},
           {_column_after_step("quantity", "quantity", sql.integer("quantity"))},
           coalesce(if(request_type = 'insert', {sql.timestamp("timestamp")}, NULL), requested_at),
           CASE request_type WHEN 'insert' THEN false WHEN 'update' THEN true ELSE is_updated END,
           CASE request_type WHEN 'insert' THEN false WHEN 'soft_delete' THEN true
                ELSE {_column_after_step("is_deleted", "isDeleted", sql.boolean("isDeleted"))} END,
           replace(request_type, 'soft_', '')
    FROM walk JOIN steps ON walk.doc_id = steps.doc_id AND steps.step > walk.step
    WHERE (request_type = 'insert') <> present
    QUALIFY steps.step = min(steps.step) OVER (PARTITION BY walk.doc_id)
)
SELECT * EXCLUDE (step, present) FROM walk QUALIFY step = max(step) OVER (PARTITION BY doc_id) AND present
"""

POSITIONS_AFTER_INSERTS = f"""
WITH {_REQUESTS_CTE}
SELECT doc_id, user_id, city, country, doc_time, is_updated, is_deleted, doc_action FROM geo_docs
UNION ALL
SELECT doc_id, {sql.integer("userId")}, {sql.text("city")}, {sql.text("country")},
       coalesce({sql.timestamp("timestamp")}, requested_at), false, false, 'insert'
FROM requests ANTI JOIN geo_docs USING (doc_id)
WHERE coll_name = 'geolocation' AND request_type = 'insert' AND doc_id IS NOT NULL AND doc IS NOT NULL
QUALIFY request_id = min(request_id) OVER (PARTITION BY doc_id)
"""

USERS_AFTER_PATCHES = f"""
WITH {TYPED_COLLECTIONS}, {_REQUESTS_CTE},
patches AS (SELECT doc_id, request_id, requested_at, doc FROM requests
            WHERE coll_name = 'dummyuser' AND request_type = 'update' AND doc IS NOT NULL)
SELECT doc_id, {_column_after_patches("user_id", "userId", sql.integer("userId"))} AS user_id,
       {_column_after_patches("score", "score", sql.finite_number(sql.scalar("score")))} AS score,
       {_column_after_patches("account_balance", "accountBalance", _BALANCE)} AS account_balance,
       {_column_after_patches("is_active", "isActive", sql.boolean("isActive"))} AS is_active,
       {_column_after_patches("NULL::VARCHAR", "tier", sql.identifier("tier"))} AS tier,
       coalesce(arg_max(requested_at, request_id), any_value(doc_time)) AS doc_time,
       if(count(doc) > 0, true, any_value(is_updated)) AS is_updated,
       {_column_after_patches("is_deleted", "isDeleted", sql.boolean("isDeleted"))} AS is_deleted,
       if(count(doc) > 0, 'update', any_value(doc_action)) AS doc_action
FROM users LEFT JOIN patches USING (doc_id) GROUP BY doc_id
"""

POSITIONS_AFTER_SOFT_DELETES = """
SELECT doc_id, user_id, coalesce(marked_at, doc_time) AS doc_time, is_updated,
       if(marked_at IS NULL, is_deleted, true) AS is_deleted, if(marked_at IS NULL, doc_action, 'delete') AS doc_action
FROM geo_docs LEFT JOIN (
    SELECT doc_id, arg_max(requested_at, request_id) AS marked_at FROM write_requests
    WHERE coll_name = 'geolocation' AND request_type = 'soft_delete' GROUP BY doc_id
) USING (doc_id)
"""

SALES_AFTER_DELETES = """
SELECT * FROM sale_docs
ANTI JOIN (SELECT doc_id FROM write_requests WHERE coll_name = 'sales' AND request_type = 'delete') USING (doc_id)
"""

DOCUMENTS_AFTER_USER_DELETES = f"""
WITH {ALL_DOCUMENTS}
SELECT coll_name, doc_id, user_id, is_deleted FROM stored
ANTI JOIN (SELECT coll_name, user_id FROM write_requests WHERE request_type = 'delete_user') USING (coll_name, user_id)
"""

PLACES_AFTER_PURGE = f"""
WITH {ALL_DOCUMENTS}
SELECT coll_name, doc_id, doc_time,
       if(is_deleted AND doc_time < TIMESTAMPTZ '2025-01-30 00:00:00Z', 'archive', 'collection') AS stored_in
FROM stored
"""
