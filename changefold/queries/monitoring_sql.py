"""DuckDB reference SQL for the monitoring queries."""

from changefold.queries import sql
from changefold.queries.sql import EVENTS, IS_WATCHED

PARTITION_AUDIT = """
WITH records AS (
    SELECT 'transaction_records' AS source_table, topic, partition_no, record_offset, record_time,
           octet_length(record_value) AS n_bytes
    FROM transaction_records
    UNION ALL
    SELECT 'document_records', topic, partition_no, record_offset, record_time, strlen(record_value)
    FROM document_records
),
stepped AS (
    SELECT *, record_offset - lag(record_offset) OVER in_order AS step FROM records
    WINDOW in_order AS (PARTITION BY source_table, topic, partition_no ORDER BY record_offset)
)
SELECT source_table, topic, partition_no, count(*) AS n_records, min(record_offset) AS first_offset,
       max(record_offset) AS last_offset, count(*) FILTER (step > 1) AS n_gaps,
       count(*) - count(n_bytes) AS n_null_values, coalesce(sum(n_bytes), 0)::BIGINT AS value_bytes,
       max(record_time) AS last_record_time
FROM stepped GROUP BY ALL
"""

FEED_AUDIT = f"""
WITH {EVENTS},
judged AS (
    SELECT seq, operation_type <> 'delete' AND doc IS NULL AS damaged,
           received_at > min(received_at) OVER (PARTITION BY doc_no ORDER BY seq DESC) AS overtaken,
           coalesce(lag(nullif(operation_type, 'update') IGNORE NULLS) OVER (PARTITION BY doc_no ORDER BY seq),
                    'delete') <> 'delete' AS present
    FROM document_events
)
SELECT db_name, coll_name, count(DISTINCT seq) AS n_events, count(*) - n_events AS n_repeats,
       count(DISTINCT seq) FILTER (present IS NULL) AS n_other,
       count(DISTINCT seq) FILTER (damaged) AS n_damaged,
       count(DISTINCT seq) FILTER (overtaken) AS n_overtaken,
       count(DISTINCT seq) FILTER (operation_type IN ('update', 'delete') AND NOT present) AS n_orphans,
       count(DISTINCT seq) FILTER (operation_type = 'insert' AND present) AS n_double_inserts
FROM change_events LEFT JOIN judged USING (seq) GROUP BY db_name, coll_name
"""

DELIVERY_DELAYS = f"""
WITH days AS (
    SELECT db_name, coll_name, {sql.utc_date("event_time")} AS event_date, count(*) AS n_events,
           list_sort(list((epoch_us(received_at) - epoch_us(event_time)) / 1e6)) AS delays
    FROM (SELECT DISTINCT * FROM change_events) GROUP BY ALL
)
SELECT * EXCLUDE (delays), len([delay FOR delay IN delays IF delay > 5]) AS n_slow,
       delays[(n_events * 50 + 99) // 100] AS p50_seconds, delays[(n_events * 95 + 99) // 100] AS p95_seconds,
       delays[(n_events * 99 + 99) // 100] AS p99_seconds, delays[-1] AS max_seconds
FROM days
"""

FEED_STALLS = f"""
SELECT coll_name, lag(received_at) OVER (PARTITION BY coll_name ORDER BY received_at) AS silent_from,
       received_at AS resumed_at, (epoch_us(resumed_at) - epoch_us(silent_from)) / 1e6 AS silent_seconds
FROM change_events WHERE {IS_WATCHED} QUALIFY silent_seconds > 900
"""

CHANGE_RATES = f"""
WITH {EVENTS}
SELECT db_name, coll_name, {sql.bucket_start("event_time", 5)} AS window_start,
       count(*) FILTER (operation_type = 'insert') AS n_inserts,
       count(*) FILTER (operation_type = 'update' AND {sql.boolean("isDeleted")} IS NOT TRUE) AS n_updates,
       count(*) FILTER (operation_type = 'update' AND {sql.boolean("isDeleted")}) AS n_soft_deletes,
       count(*) FILTER (operation_type = 'delete') AS n_deletes,
       count(*) FILTER (operation_type NOT IN ('insert', 'update', 'delete')) AS n_other,
       count(DISTINCT doc_id) AS n_documents
FROM events GROUP BY ALL
"""
