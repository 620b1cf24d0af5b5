"""DuckDB reference SQL for the index and document schema queries."""

from changefold.queries import sql
from changefold.queries.sql import (
    ARRIVAL_ORDER,
    ARRIVAL_ORDER_DESC,
    TOPIC_DOCUMENTS,
    TYPED_COLLECTIONS,
)

_FIELD_CTES = f"""{TOPIC_DOCUMENTS},
fields AS (
    SELECT topic, index_name, {ARRIVAL_ORDER}, field.key AS field_name, field.value, {sql.json_type("field.value")} AS kind
    FROM objects, json_each(doc) AS field
)"""

_WRITE_CTES = f"""{TOPIC_DOCUMENTS},
writes AS (
    SELECT *, row_number() OVER (PARTITION BY index_name, doc_id ORDER BY {ARRIVAL_ORDER_DESC}) = 1 AS is_latest FROM usable
)"""

INDEX_CATALOG = f"""
WITH {TOPIC_DOCUMENTS}
SELECT index_name, count(DISTINCT doc_id) AS n_docs, count(doc_id) - n_docs AS n_superseded,
       count(*) - count(doc_id) AS n_unusable, max(record_time) FILTER (doc_id IS NOT NULL) AS last_write
FROM (SELECT *, {sql.text("_id")} AS doc_id FROM parsed) GROUP BY index_name
"""

BATCH_CONTRIBUTIONS = f"""
WITH {_WRITE_CTES}
SELECT index_name, {sql.utc_date("record_time")} AS batch_date,
       count(*) AS n_before, sum(strlen(record_value))::BIGINT AS bytes_before,
       count(*) FILTER (is_latest) AS n_kept, sum(if(is_latest, strlen(record_value), 0))::BIGINT AS bytes_kept
FROM writes GROUP BY ALL
"""

SALES_INDEX_MISMATCHES = f"""
WITH {TOPIC_DOCUMENTS}, {TYPED_COLLECTIONS},
indexed AS (
    SELECT doc_id, {sql.money(sql.scalar("price"))} AS index_price, {sql.integer("quantity")} AS index_quantity,
           {sql.boolean("isDeleted")} AS index_is_deleted
    FROM usable WHERE topic = 'mass.sales'
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY {ARRIVAL_ORDER_DESC}) = 1
)
SELECT doc_id,
       CASE WHEN indexed.doc_id IS NULL THEN 'missing' WHEN sales.doc_id IS NULL THEN 'left_over'
            WHEN (price, quantity, is_deleted) IS DISTINCT FROM (index_price, index_quantity, index_is_deleted)
            THEN 'stale' END AS status,
       price AS source_price, index_price, quantity AS source_quantity, index_quantity,
       is_deleted AS source_is_deleted, index_is_deleted
FROM sales FULL JOIN indexed USING (doc_id) WHERE status IS NOT NULL
"""

INFERRED_SCHEMAS = rf"""
WITH {_FIELD_CTES},
typed AS (
    SELECT *, CASE WHEN kind <> 'number' THEN nullif(kind, 'null')
                   WHEN try_cast(regexp_extract(value, '^-?\d+$') AS BIGINT) IS NULL THEN 'double'
                   ELSE 'long' END AS type
    FROM fields
)
SELECT topic, field_name,
       CASE WHEN count(DISTINCT type) <= 1 THEN coalesce(min(type), 'null')
            WHEN bool_and(type IN ('long', 'double')) THEN 'double' ELSE 'variant' END AS field_type,
       count(*) AS n_present, count(type) < any_value(n_records) AS is_optional
FROM typed JOIN (SELECT topic, count(*) AS n_records FROM objects GROUP BY topic) USING (topic)
GROUP BY topic, field_name
"""

EVOLVED_COLUMNS = f"""
WITH {_FIELD_CTES},
days AS (SELECT {sql.utc_date("record_time")} AS day FROM objects WHERE topic = 'mass.sales'),
seen AS (
    SELECT field_name, min({sql.utc_date("record_time")}) AS first_date, count(*) FILTER (kind <> 'null') AS n_filled
    FROM fields WHERE topic = 'mass.sales' GROUP BY field_name
)
SELECT *, (SELECT count(*) FROM days) - n_filled AS n_null,
       (SELECT count(*) FROM days WHERE day < first_date) AS n_older
FROM seen
"""

INDEX_MAPPINGS = f"""
WITH RECURSIVE {_WRITE_CTES},
nodes AS (
    SELECT index_name, doc_id, field.key AS field_path, field.value AS node
    FROM writes, json_each(doc) AS field WHERE is_latest AND field.key <> '_id'
    UNION ALL
    SELECT index_name, doc_id, field_path || if(json_type(node) = 'ARRAY', '[]', '.' || child.key), child.value
    FROM nodes, json_each(node) AS child WHERE json_type(node) IN ('ARRAY', 'OBJECT')
)
SELECT index_name, field_path, {sql.json_type("node")} AS field_type, count(DISTINCT doc_id) AS n_docs
FROM nodes GROUP BY ALL
"""

SCHEMA_VERSIONS = f"""
WITH {_FIELD_CTES},
signed AS (
    SELECT topic, {ARRIVAL_ORDER}, coalesce(string_agg(field_name || ':' || kind, ',' ORDER BY field_name), '') AS signature
    FROM objects LEFT JOIN fields USING (topic, {ARRIVAL_ORDER}) GROUP BY ALL
),
firsts AS (
    SELECT *, count(*) OVER (PARTITION BY topic, signature) AS n_records FROM signed
    QUALIFY row_number() OVER (PARTITION BY topic, signature ORDER BY {ARRIVAL_ORDER}) = 1
)
SELECT topic || '-value' AS subject, row_number() OVER (PARTITION BY topic ORDER BY {ARRIVAL_ORDER}) AS version, signature,
       record_time AS first_time, partition_no AS first_partition, record_offset AS first_offset, n_records
FROM firsts
"""

TYPE_CONFLICTS = f"""
WITH {_FIELD_CTES}
SELECT topic, partition_no, record_offset, field_name,
       first_value(kind) OVER (PARTITION BY index_name, field_name ORDER BY {ARRIVAL_ORDER}, topic) AS mapped_type,
       kind AS found_type
FROM fields WHERE kind <> 'null' QUALIFY mapped_type <> found_type
"""

EXACT_FIELD_CARDINALITY = f"""
WITH {_FIELD_CTES}
SELECT topic, field_name, count(*) AS n_values, count(DISTINCT value ->> '$') AS distinct_values
FROM fields WHERE kind = 'string' GROUP BY ALL
"""
