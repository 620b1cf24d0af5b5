"""DuckDB SQL equivalents of the alert queries."""

from changefold.queries import sql
from changefold.queries.sql import (
    ARRIVAL_ORDER,
    EVENTS,
    STORED_TRANSACTIONS,
    TOPIC_DOCUMENTS,
    TYPED_COLLECTIONS,
)

_EDGE_CTES = f"""
uses AS (
    SELECT DISTINCT user_id, ip_address FROM transaction_docs
    WHERE user_id IS NOT NULL AND {sql.ipv4_to_number("ip_address")} IS NOT NULL
),
links AS MATERIALIZED (
    SELECT DISTINCT one.user_id, other.user_id AS neighbour FROM uses AS one JOIN uses AS other USING (ip_address)
),
everyone AS (SELECT DISTINCT user_id FROM transaction_docs WHERE user_id IS NOT NULL)"""

BALANCE_CHANGES = f"""
WITH {EVENTS},
readings AS (
    SELECT *, {sql.money(sql.scalar("accountBalance"))} AS balance FROM document_events
    WHERE db_name = 'mass' AND coll_name = 'dummyuser' AND (balance IS NOT NULL OR operation_type = 'delete')
)
SELECT seq, doc_id, event_time, lag(seq) OVER in_order AS previous_seq, lag(balance) OVER in_order AS old_balance,
       balance AS new_balance
FROM readings WINDOW in_order AS (PARTITION BY doc_id ORDER BY seq)
QUALIFY 2 * abs(new_balance - old_balance) > abs(old_balance)
"""

_TREND_BREAK_DETECTION = f"""
calendar AS (
    SELECT store_location,
           unnest(generate_series(min(sale_day), (SELECT max(sale_day) FROM used), INTERVAL 1 DAY))::DATE, 0
    FROM used GROUP BY store_location
),
days AS (
    SELECT store_location, sale_day, {sql.total("amount")} AS revenue,
           sum(revenue) OVER week_before AS before, count(*) OVER week_before AS n_before
    FROM (FROM used UNION ALL FROM calendar) GROUP BY store_location, sale_day
    WINDOW week_before AS (PARTITION BY store_location ORDER BY sale_day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT store_location, sale_day, revenue, before::DOUBLE / 7 AS baseline,
       if(7 * revenue > before, 'up', 'down') AS direction
FROM days WHERE n_before = 7 AND 2 * abs(7 * revenue - before) > abs(before)"""

TREND_BREAKS = f"""
WITH {TYPED_COLLECTIONS},
used AS (
    SELECT store_location, {sql.utc_date("sale_date")} AS sale_day, amount
    FROM sales WHERE NOT is_deleted AND sale_date IS NOT NULL
),
{_TREND_BREAK_DETECTION}
"""

FEED_TREND_BREAKS = f"""
WITH {EVENTS}, {sql.replay("state", "db_name = 'mass' AND coll_name = 'sales'")},
used AS (
    SELECT {sql.text("storeLocation")} AS store_location, {sql.utc_date(sql.timestamp("saleDate"))} AS sale_day,
           {sql.SALE_AMOUNT} AS amount
    FROM state WHERE NOT {sql.boolean("isDeleted")} AND sale_day IS NOT NULL
),
{_TREND_BREAK_DETECTION}
"""

TRANSACTION_BURSTS = f"""
WITH {STORED_TRANSACTIONS}
SELECT transaction_id, user_id, transaction_time, count(*) OVER span AS n_in_span,
       max(transaction_amount) OVER span AS largest_amount
FROM first_stored WHERE user_id IS NOT NULL AND transaction_time IS NOT NULL AND isfinite(transaction_amount)
WINDOW span AS (PARTITION BY user_id ORDER BY epoch_us(transaction_time) RANGE 599999999 PRECEDING)
QUALIFY n_in_span >= 5
"""

UNUSUAL_AMOUNTS = f"""
WITH {STORED_TRANSACTIONS}
SELECT transaction_id, user_id, transaction_amount, quantile_disc(transaction_amount, 0.25) OVER own AS lower_quartile,
       quantile_disc(transaction_amount, 0.75) OVER own AS upper_quartile
FROM first_stored WHERE user_id IS NOT NULL AND isfinite(transaction_amount)
WINDOW own AS (PARTITION BY user_id)
QUALIFY count(*) OVER own >= 8 AND transaction_amount > upper_quartile + 3 * (upper_quartile - lower_quartile)
"""

LOCATION_JUMPS = f"""
WITH {TYPED_COLLECTIONS},
points AS (
    SELECT *, [cos(radians(latitude)) * cos(radians(longitude)), cos(radians(latitude)) * sin(radians(longitude)),
               sin(radians(latitude))] AS point
    FROM live_positions WHERE user_id IS NOT NULL AND doc_time IS NOT NULL
)
SELECT doc_id, user_id, lag(doc_id) OVER in_order AS previous_doc_id,
       2 * 6371 * asin(least(1, list_distance(point, lag(point, 1, point) OVER in_order) / 2)) AS distance_km,
       (epoch_us(doc_time) - epoch_us(lag(doc_time) OVER in_order)) / 1e6 AS elapsed_seconds
FROM points WINDOW in_order AS (PARTITION BY user_id ORDER BY doc_time, doc_id)
QUALIFY distance_km > 500 AND distance_km > elapsed_seconds / 3600 * 1000
"""

ADDRESS_GROUPS = f"""
WITH RECURSIVE {_EDGE_CTES},
reach AS (
    SELECT user_id, user_id AS origin FROM everyone ANTI JOIN (FROM links WHERE neighbour < user_id) USING (user_id)
    UNION
    SELECT neighbour, origin FROM reach JOIN links USING (user_id) WHERE origin < neighbour
)
SELECT user_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reach GROUP BY user_id
"""

EXPOSURE_HOPS = f"""
WITH RECURSIVE {_EDGE_CTES},
reach (user_id, hops, nearest_flagged_user) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, 0::BIGINT, user_id FROM transaction_docs
    WHERE user_id IS NOT NULL AND transaction_amount > 10000 AND isfinite(transaction_amount)
    UNION ALL
    SELECT neighbour, min(hops) + 1, min(nearest_flagged_user) FROM reach JOIN links USING (user_id)
    WHERE neighbour NOT IN (SELECT user_id FROM recurring.reach) GROUP BY neighbour
)
SELECT * FROM everyone LEFT JOIN reach USING (user_id)
"""

PRICE_CHANGES = f"""
WITH {TOPIC_DOCUMENTS}
SELECT partition_no, record_offset, record_time, doc_id,
       lag(price) OVER (PARTITION BY doc_id ORDER BY {ARRIVAL_ORDER}) AS old_price, price AS new_price
FROM (SELECT *, {sql.money(sql.scalar("price"))} AS price FROM usable)
WHERE topic = 'mass.sales' AND price IS NOT NULL
QUALIFY 2 * abs(new_price - old_price) > abs(old_price)
"""

SAVED_FILTER_MATCHES = f"""
WITH {EVENTS}, {sql.saved_filter_matches("(FROM events WHERE operation_type = 'insert')", "seq")}
SELECT filter_id, seq, db_name, coll_name, doc_id FROM matches JOIN events USING (seq)
"""
