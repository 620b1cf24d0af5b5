"""DuckDB SQL equivalents of the collection queries."""

from changefold.queries import sql
from changefold.queries.sql import (
    ALL_DOCUMENTS,
    EVENTS,
    TOPIC_DOCUMENTS,
    TYPED_COLLECTIONS,
)

COLLECTION_COUNTS = """
SELECT 'dummyuser' AS coll_name, count(*) AS n_documents FROM user_docs
UNION ALL SELECT 'geolocation', count(*) FROM geo_docs
UNION ALL SELECT 'sales', count(*) FROM sale_docs
"""

ALL_USERS = "SELECT * FROM user_docs"

ALL_SALES = "SELECT * FROM sale_docs"

LIVE_SALES = "SELECT * FROM sale_docs WHERE NOT is_deleted"

NEXT_LIVE_BATCH = f"""
WITH {ALL_DOCUMENTS}
SELECT coll_name, doc_id, user_id, doc_time, doc_action FROM stored WHERE NOT is_deleted
QUALIFY row_number() OVER (PARTITION BY coll_name ORDER BY doc_id) <= 10
"""

TYPED_USER_RECORDS = f"""
WITH {TOPIC_DOCUMENTS}
SELECT partition_no, record_offset, doc_id, {sql.integer("userId")} AS user_id,
       {sql.finite_number(sql.scalar("score"))} AS score, {sql.integer("age")} AS age,
       {sql.integer("heightInCm")} AS height_in_cm, {sql.finite_number(sql.scalar("weightInKg"))} AS weight_in_kg,
       {sql.money(sql.scalar("accountBalance"))} AS account_balance,
       {sql.integer("transactionCount")} AS transaction_count, {sql.integer("loginAttempts")} AS login_attempts,
       {sql.finite_number(sql.scalar("averageSessionTimeInMinutes"))} AS average_session_time_in_minutes,
       {sql.boolean("isActive")} AS is_active, {sql.timestamp("lastLogin")} AS last_login,
       {sql.boolean("isDeleted")} AS is_deleted
FROM objects WHERE topic = 'mass.dummyuser'
"""

TYPED_POSITION_RECORDS = f"""
WITH {TOPIC_DOCUMENTS}
SELECT partition_no, record_offset, doc_id, {sql.integer("userId")} AS user_id,
       coalesce({sql.finite_number(sql.scalar("longitude"))}, {sql.finite_number("doc ->> '$.location[0]'")}) AS longitude,
       coalesce({sql.finite_number(sql.scalar("latitude"))}, {sql.finite_number("doc ->> '$.location[1]'")}) AS latitude,
       {sql.text("city")} AS city, {sql.text("country")} AS country, {sql.timestamp("timestamp")} AS doc_time
FROM objects WHERE topic = 'mass.geolocation'
"""

NUMERIC_POSITIONS = f"""
WITH {TYPED_COLLECTIONS}
SELECT doc_id, user_id, longitude, latitude, coalesce(abs(longitude) <= 180 AND abs(latitude) <= 90, false) AS is_valid,
       city, country
FROM positions
"""

TYPED_SALE_INSERTS = f"""
WITH {EVENTS}
SELECT seq, db_name, doc_id, {sql.integer("productId")} AS product_id, {sql.integer("userId")} AS user_id,
       {sql.money(sql.scalar("price"))} AS price, {sql.integer("quantity")} AS quantity,
       CAST(price AS DECIMAL(38, 2)) * quantity AS amount, {sql.timestamp("saleDate")} AS sale_date,
       {sql.text("storeLocation")} AS store_location, {sql.text("paymentMethod")} AS payment_method
FROM events WHERE coll_name = 'sales' AND operation_type = 'insert' AND doc IS NOT NULL
"""

RANGE_VIOLATIONS = f"""
WITH {TYPED_COLLECTIONS}, {ALL_DOCUMENTS},
checks (coll_name, doc_id, field_name, in_range) AS (
    SELECT coll_name, doc_id, 'user_id', user_id = user_id FROM stored
    UNION ALL SELECT 'dummyuser', doc_id, 'score', if(isnan(score), NULL, score BETWEEN 0 AND 100) FROM users
    UNION ALL SELECT 'dummyuser', doc_id, 'age', age BETWEEN 18 AND 70 FROM users
    UNION ALL SELECT 'dummyuser', doc_id, 'account_balance', account_balance BETWEEN 100 AND 10000 FROM users
    UNION ALL SELECT 'sales', doc_id, 'price', price BETWEEN 10 AND 1000 FROM sales
    UNION ALL SELECT 'sales', doc_id, 'quantity', quantity BETWEEN 1 AND 10 FROM sales
    UNION ALL SELECT 'geolocation', doc_id, 'longitude', abs(longitude) <= 180 FROM positions
    UNION ALL SELECT 'geolocation', doc_id, 'latitude', abs(latitude) <= 90 FROM positions
)
SELECT coll_name, doc_id, field_name, if(in_range IS NULL, 'no_value', 'out_of_range') AS problem
FROM checks WHERE in_range IS NOT TRUE
"""
