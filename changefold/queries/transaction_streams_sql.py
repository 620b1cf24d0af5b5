"""DuckDB reference SQL for the final output of the streaming jobs on the transaction topic."""

from changefold.queries import sql
from changefold.queries.sql import ARRIVAL_ORDER, DECODED_TRANSACTIONS, EVENTS
from changefold.queries.transactions_sql import REJECTED_RECORDS

SERVED_TRANSACTIONS = f"""
WITH {DECODED_TRANSACTIONS}
SELECT * EXCLUDE ({ARRIVAL_ORDER}), transaction_amount * 1.1 AS adjusted_amount, 'Unknown Location' AS location,
       transaction_amount > 10000 AS is_alert
FROM large_arrived
"""

RECORD_OUTCOMES = f"""
SELECT partition_no, record_offset, coalesce(reason, 'decoded') AS outcome
FROM transaction_records LEFT JOIN ({REJECTED_RECORDS}) USING (partition_no, record_offset)
"""

USER_TOTALS = f"""
WITH {DECODED_TRANSACTIONS}
SELECT user_id, sum(transaction_amount) AS total_transaction_amount, count(transaction_id) AS transaction_count
FROM large_arrived GROUP BY user_id
"""

USER_AVERAGES_BY_WINDOW = f"""
WITH {DECODED_TRANSACTIONS}
SELECT user_id, {sql.bucket_start("transaction_time", 5)} AS window_start,
       window_start + INTERVAL 5 MINUTE AS window_end,
       avg(transaction_amount) AS avg_transaction_amount, count(*) AS n_transactions
FROM large_arrived WHERE transaction_time IS NOT NULL GROUP BY ALL
"""

LOCATION_SLIDING_TOTALS = f"""
WITH {DECODED_TRANSACTIONS},
located AS (
    SELECT *, coalesce(place_name, 'Unknown Location') AS location
    FROM (SELECT *, {sql.ipv4_to_number("ip_address")} AS address FROM large_arrived)
    LEFT JOIN ip_ranges ON address BETWEEN first_address AND last_address
    WHERE record_time <= transaction_time + INTERVAL 10 MINUTE
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY last_address - first_address, range_id) = 1
)
SELECT location, {sql.bucket_start("transaction_time", 15)} - to_minutes(minutes_back) AS window_start,
       count(*) AS n_transactions, sum(transaction_amount) AS total_amount
FROM (SELECT *, unnest([0, 15, 30, 45]) AS minutes_back FROM located) GROUP BY ALL
"""

USER_SESSIONS = f"""
WITH {DECODED_TRANSACTIONS},
marked AS (
    SELECT *, transaction_time > lag(transaction_time) OVER in_order + INTERVAL 30 MINUTE AS opens
    FROM arrived WHERE user_id IS NOT NULL AND transaction_time IS NOT NULL
    WINDOW in_order AS (PARTITION BY user_id ORDER BY transaction_time)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY transaction_time) AS session_no FROM marked
)
SELECT user_id, min(transaction_time) AS session_start, max(transaction_time) AS session_end,
       count(*) AS n_transactions, max(transaction_amount) AS largest_amount
FROM numbered GROUP BY user_id, session_no
"""

NOTIFICATIONS = f"""
WITH RECURSIVE {DECODED_TRANSACTIONS},
alerts AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY {ARRIVAL_ORDER}) AS alert_no
    FROM large_arrived WHERE transaction_amount > 10000
),
walk AS (
    SELECT user_id, alert_no, struct_pack(transaction_id, record_time, transaction_amount) AS notice
    FROM alerts WHERE alert_no = 1
    UNION ALL
    SELECT alerts.user_id, alerts.alert_no,
           CASE WHEN record_time < notice.record_time + INTERVAL 30 MINUTE THEN notice
                ELSE struct_pack(transaction_id, record_time, transaction_amount) END
    FROM walk JOIN alerts ON walk.user_id IS NOT DISTINCT FROM alerts.user_id AND alerts.alert_no = walk.alert_no + 1
)
SELECT notice.transaction_id, user_id, notice.record_time AS notified_at, notice.transaction_amount,
       count(*) - 1 AS n_suppressed
FROM walk GROUP BY ALL
"""

SALE_PAYMENTS = f"""
WITH {DECODED_TRANSACTIONS}, {EVENTS},
due AS (
    SELECT seq, doc_id, event_time, {sql.identifier("userId")} AS user_id, {sql.SALE_AMOUNT} AS amount_due
    FROM events WHERE db_name = 'mass' AND coll_name = 'sales' AND operation_type = 'insert'
)
SELECT seq, doc_id, due.user_id, amount_due, count(transaction_time) AS n_payments,
       min(transaction_time) AS first_paid_at
FROM due LEFT JOIN arrived
  ON due.user_id = arrived.user_id AND abs(transaction_amount - amount_due) <= 0.005
 AND transaction_time BETWEEN event_time AND event_time + INTERVAL 15 MINUTE
GROUP BY ALL
"""
