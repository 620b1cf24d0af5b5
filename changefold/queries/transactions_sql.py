"""DuckDB reference SQL for the transaction queries."""

from changefold.queries import sql
from changefold.queries.sql import DECODED_TRANSACTIONS, EVENTS, STORED_TRANSACTIONS

_TRANSACTION_COLUMNS = (
    "transaction_id, user_id, transaction_amount, ip_address, transaction_time"
)

DECODED_RECORDS = f"WITH {DECODED_TRANSACTIONS} SELECT * FROM decoded"

LARGE_TRANSACTIONS_WITH_DUPLICATES = "SELECT * FROM transaction_docs WHERE transaction_amount > 1000 AND isfinite(transaction_amount)"

SURCHARGED_TRANSACTIONS = f"WITH {STORED_TRANSACTIONS} SELECT *, transaction_amount * 1.1 AS adjusted_amount FROM large_stored"

HIGH_VALUE_STORED = f"WITH {STORED_TRANSACTIONS} SELECT * FROM large_stored WHERE transaction_amount > 10000"

HIGH_VALUE_ARRIVED = f"WITH {DECODED_TRANSACTIONS} SELECT {_TRANSACTION_COLUMNS} FROM large_arrived WHERE transaction_amount > 10000"

DEDUPLICATED_TRANSACTIONS = """
SELECT transaction_id, doc_id, user_id, transaction_amount, ip_address, transaction_time,
       count(*) OVER copies AS n_copies,
       count(DISTINCT (user_id, transaction_amount, ip_address, transaction_time)) OVER copies > 1 AS has_conflict
FROM transaction_docs
WINDOW copies AS (PARTITION BY transaction_id)
QUALIFY doc_id = min(doc_id) OVER copies
"""

USER_TOTALS = f"""
WITH {STORED_TRANSACTIONS}
SELECT user_id, sum(transaction_amount) AS total_transaction_amount, count(transaction_id) AS transaction_count
FROM large_stored GROUP BY user_id
"""

USER_AVERAGES_BY_TIMESTAMP = f"""
WITH {STORED_TRANSACTIONS}
SELECT user_id, transaction_time, avg(transaction_amount) AS avg_transaction_amount FROM large_stored GROUP BY ALL
"""

USER_AVERAGES_BY_WINDOW = f"""
WITH {STORED_TRANSACTIONS}
SELECT user_id, {sql.bucket_start("transaction_time", 5)} AS window_start,
       window_start + INTERVAL 5 MINUTE AS window_end,
       avg(transaction_amount) AS avg_transaction_amount, count(*) AS n_transactions
FROM large_stored WHERE transaction_time IS NOT NULL GROUP BY ALL
"""

RANGE_LOCATIONS = f"""
SELECT doc_id, ip_address, range_id, coalesce(place_name, 'Unknown Location') AS location
FROM (SELECT *, {sql.ipv4_to_number("ip_address")} AS address FROM transaction_docs)
LEFT JOIN ip_ranges ON address BETWEEN first_address AND last_address
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY last_address - first_address, range_id) = 1
"""

UNKNOWN_LOCATIONS = (
    "SELECT doc_id, ip_address, 'Unknown Location' AS location FROM transaction_docs"
)

ZONE_LOCATIONS = r"""
SELECT doc_id, ip_address,
       CASE WHEN len(string_split(ip_address, '.')) = 4 THEN 'Zone ' || regexp_extract(ip_address, '^[^.]*\.[^.]*')
            ELSE 'Unknown Location' END AS location
FROM transaction_docs
"""

REJECTED_RECORDS = f"""
WITH {DECODED_TRANSACTIONS}
SELECT partition_no, record_offset,
       CASE WHEN coalesce(octet_length(record_value), 0) = 0 THEN 'empty'
            WHEN doc IS NULL THEN 'not_object'
            WHEN {sql.json_type("doc -> 'transactionAmount'")} NOT IN ('null', 'number') THEN 'bad_amount'
            WHEN json_type(doc, '$.timestamp') <> 'NULL' AND {sql.timestamp("timestamp")} IS NULL THEN 'bad_timestamp'
       END AS reason,
       hex(record_value) AS raw_hex
FROM parsed WHERE reason IS NOT NULL
"""

BACKFILLED_AND_MERGED = f"""
WITH {STORED_TRANSACTIONS}, {DECODED_TRANSACTIONS}
SELECT {_TRANSACTION_COLUMNS}, transaction_amount * 1.1 AS adjusted_amount, origin
FROM (SELECT {_TRANSACTION_COLUMNS}, 'stored' AS origin FROM large_stored UNION ALL SELECT {_TRANSACTION_COLUMNS}, 'topic' FROM large_arrived)
QUALIFY origin = min(origin) OVER (PARTITION BY transaction_id)
"""

TRANSACTION_BALANCES = f"""
WITH {DECODED_TRANSACTIONS}, {EVENTS},
owners AS (
    SELECT doc_no, seq, {sql.identifier("userId")} AS owner
    FROM document_events WHERE operation_type IN ('insert', 'replace')
),
readings AS (
    SELECT owner, event.seq, event_time, {sql.money(sql.scalar("accountBalance"))} AS balance
    FROM document_events AS event ASOF JOIN owners ON event.doc_no = owners.doc_no AND event.seq >= owners.seq
    WHERE db_name = 'mass' AND coll_name = 'dummyuser' AND balance IS NOT NULL
)
SELECT transaction_id, user_id, transaction_time, transaction_amount, balance, seq AS balance_seq
FROM large_arrived LEFT JOIN readings ON user_id = owner AND event_time <= transaction_time
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY event_time DESC, seq DESC) = 1
"""
