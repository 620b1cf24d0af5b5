"""DuckDB reference SQL for the dashboard queries."""

from changefold.queries import sql
from changefold.queries.sql import (
    ALL_DOCUMENTS,
    ARRIVAL_ORDER_DESC,
    TOPIC_DOCUMENTS,
    TYPED_COLLECTIONS,
)

_IS_LATEST = "row_number() OVER (PARTITION BY user_id ORDER BY doc_time DESC NULLS LAST, doc_id DESC) = 1"
_LABEL = f"'User ' || {sql.identifier('userId')} AS label"
_SALE_DAY = sql.utc_date("sale_date")
_REVENUE = sql.total("amount")

SALES_TO_CHECK = f"""
WITH {TYPED_COLLECTIONS}
SELECT doc_id, price, quantity, sale_date, store_location, payment_method FROM sales
WHERE (price >= 250 AND payment_method IN ('invoice', 'deposit') AND sale_date IS NOT NULL)
   OR (regexp_matches(store_location, '^[A-M][a-z]+(ton|burg|ford)') AND (quantity > 2) IS NOT TRUE)
"""

CUSTOMER_BANDS = f"""
WITH {TYPED_COLLECTIONS}
SELECT doc_id, user_id, if(NOT is_active, 0, account_balance)::DECIMAL(12, 2) AS balance,
       if(height_in_cm > 0, weight_in_kg / (height_in_cm / 100) ** 2, NULL) AS bmi,
       if(balance >= 5000, 'premium', 'standard') AS band
FROM users
"""

BEST_STORE_WEEKS = f"""
WITH {TYPED_COLLECTIONS},
weeks AS (
    SELECT date_trunc('week', {_SALE_DAY})::DATE AS week_start, store_location, payment_method,
           count(*) AS n_sales, {_REVENUE} AS revenue, avg(quantity) AS avg_quantity
    FROM sales WHERE NOT is_deleted AND sale_date IS NOT NULL GROUP BY ALL
)
SELECT row_number() OVER best_first AS row_no, * FROM weeks
WINDOW best_first AS (ORDER BY revenue DESC, week_start, store_location NULLS FIRST, payment_method NULLS FIRST)
QUALIFY row_no <= 100
"""

PANEL_VALUES = f"""
WITH {sql.EVENTS}, {sql.replay("state", sql.IS_WATCHED)}, {sql.saved_filter_matches("state", "doc_no")},
watched AS (
    SELECT filter_id, count(*)::DOUBLE AS n_profiles, avg({sql.finite_number(sql.scalar("score"))}) AS mean_score
    FROM matches JOIN state USING (doc_no) WHERE coll_name = 'dummyuser' AND NOT {sql.boolean("isDeleted")} GROUP BY ALL
)
SELECT 'revenue' AS panel, 0::BIGINT AS edit_no,
       json_object('payment_method', {sql.text("paymentMethod")})::VARCHAR AS group_key,
       'revenue' AS measure, {sql.total(sql.SALE_AMOUNT)}::DOUBLE AS value
FROM state WHERE coll_name = 'sales' GROUP BY group_key
UNION ALL
SELECT 'watched_users', 0, json_object('filter_id', filter_id)::VARCHAR,
       unnest(['n_profiles', 'mean_score']), unnest([n_profiles, mean_score])
FROM watched
"""

USER_SUMMARY = f"""
WITH {TYPED_COLLECTIONS}
SELECT user_id, doc_id AS profile_doc_id, score, account_balance, country, count(sale_id) AS n_sales,
       {_REVENUE} AS revenue
FROM (SELECT * FROM users WHERE NOT is_deleted AND user_id IS NOT NULL QUALIFY {_IS_LATEST})
LEFT JOIN (SELECT user_id, country FROM geo_docs WHERE NOT is_deleted QUALIFY {_IS_LATEST}) USING (user_id)
LEFT JOIN (SELECT user_id, doc_id AS sale_id, amount FROM sales WHERE NOT is_deleted) USING (user_id)
GROUP BY ALL
"""

USERS_WITHOUT_LIVE_PROFILE = f"""
WITH {ALL_DOCUMENTS}
SELECT user_id, if(user_id IN (SELECT user_id FROM user_docs), 'not_live', 'missing') AS status,
       count(*) FILTER (coll_name = 'sales') AS n_sales, count(*) FILTER (coll_name = 'geolocation') AS n_positions,
       max(doc_time) AS last_seen
FROM stored WHERE NOT is_deleted AND user_id IS NOT NULL
GROUP BY user_id HAVING NOT bool_or(coll_name = 'dummyuser')
"""

SCORE_HISTOGRAM = f"""
SELECT (floor(age / 10) * 10)::BIGINT AS age_band, least(floor(score / 10) * 10, 90)::INTEGER AS score_band,
       count(*) AS n_users, n_users / sum(n_users) OVER (PARTITION BY age_band) AS band_share
FROM (SELECT * FROM user_docs WHERE NOT is_deleted AND user_id IS NOT NULL QUALIFY {_IS_LATEST})
WHERE NOT isnan(score) AND score BETWEEN 0 AND 100 GROUP BY age_band, score_band
"""

SCORE_POINTS = f"""
WITH {TOPIC_DOCUMENTS}
SELECT partition_no, record_offset, record_time, {_LABEL}, {sql.number("score")} AS score
FROM objects WHERE topic = 'mass.dummyuser'
"""

LEADERBOARD = f"""
WITH {TOPIC_DOCUMENTS},
latest AS (
    SELECT doc_id, {_LABEL}, {sql.number("score")} AS score, {sql.boolean("isDeleted")} AS is_deleted
    FROM usable WHERE topic = 'mass.dummyuser'
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY {ARRIVAL_ORDER_DESC}) = 1
)
SELECT row_number() OVER (ORDER BY score DESC, doc_id) AS board_rank, doc_id, label, score
FROM latest WHERE NOT is_deleted AND score IS NOT NULL QUALIFY board_rank <= 100
"""

DRILLDOWN_TOTALS = f"""
WITH {TYPED_COLLECTIONS}
SELECT grouping(sale_day) = 0 AS by_day, grouping(store_location) = 0 AS by_store,
       grouping(payment_method) = 0 AS by_payment, sale_day, store_location, payment_method,
       count(*) AS n_sales, count(DISTINCT user_id) AS n_buyers, {_REVENUE} AS revenue
FROM (SELECT *, {_SALE_DAY} AS sale_day FROM sales WHERE NOT is_deleted)
GROUP BY CUBE (sale_day, store_location, payment_method) HAVING n_sales > 0
"""

TOP_PRODUCTS = f"""
WITH {TYPED_COLLECTIONS},
products AS (
    SELECT store_location, product_id, count(*) AS n_sales, {_REVENUE} AS revenue
    FROM sales WHERE NOT is_deleted AND product_id IS NOT NULL GROUP BY ALL
)
SELECT store_location,
       row_number() OVER (PARTITION BY store_location ORDER BY revenue DESC, product_id) AS product_rank,
       product_id, n_sales, revenue,
       revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY store_location), 0)::DOUBLE AS revenue_share
FROM products QUALIFY product_rank <= 5
"""

SALES_BY_COUNTRY = f"""
WITH {TYPED_COLLECTIONS},
located AS (
    SELECT sale_date, amount, country FROM sales
    LEFT JOIN geo_docs AS geo ON NOT geo.is_deleted AND geo.user_id = sales.user_id AND geo.doc_time <= sale_date
    WHERE NOT sales.is_deleted AND sale_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sales.doc_id ORDER BY geo.doc_time DESC, geo.doc_id DESC) = 1
)
SELECT {_SALE_DAY} AS sale_day, coalesce(country, 'Unknown Location') AS country, count(*) AS n_sales,
       {_REVENUE} AS revenue
FROM located GROUP BY ALL
"""

REVENUE_TREND_LINES = f"""
WITH {TYPED_COLLECTIONS},
used AS (
    SELECT store_location, amount, {_SALE_DAY} - min({_SALE_DAY}) OVER () AS day
    FROM sales WHERE NOT is_deleted AND sale_date IS NOT NULL
),
calendar AS (
    SELECT store_location, 0 AS amount, unnest(range((SELECT max(day) + 1 FROM used))) AS day
    FROM (SELECT DISTINCT store_location FROM used)
),
days AS (
    SELECT store_location, day, sum(amount)::DOUBLE AS revenue FROM (FROM used UNION ALL FROM calendar) GROUP BY ALL
)
SELECT store_location, count(*) AS n_days, avg(revenue) AS mean_revenue,
       if(n_days > 1, regr_slope(revenue, day), NULL) AS slope,
       regr_intercept(revenue, day) + slope * n_days AS next_day_revenue
FROM days GROUP BY store_location
"""

GRID_DENSITY = f"""
WITH {TYPED_COLLECTIONS}
SELECT cell_degrees, floor(longitude / cell_degrees)::INTEGER AS cell_x,
       floor(latitude / cell_degrees)::INTEGER AS cell_y,
       count(*) AS n_points, count(DISTINCT user_id) AS n_users, count(*) FILTER (is_active) AS n_active,
       avg(longitude) AS mean_longitude, avg(latitude) AS mean_latitude
FROM (SELECT *, unnest([1, 10]) AS cell_degrees FROM live_positions) GROUP BY ALL
"""

HOTSPOT_REGIONS = f"""
WITH RECURSIVE {TYPED_COLLECTIONS},
dense AS MATERIALIZED (
    SELECT floor(if(longitude = 180, -180, longitude))::INTEGER AS x, floor(latitude)::INTEGER AS y,
           count(*) AS n_points
    FROM live_positions GROUP BY x, y QUALIFY n_points > avg(n_points) OVER ()
),
reach AS (
    SELECT x, y, [x, y] AS origin FROM dense
    UNION
    SELECT dense.x, dense.y, origin
    FROM reach JOIN dense ON abs(dense.x - reach.x) IN (0, 1, 359) AND abs(dense.y - reach.y) <= 1
)
SELECT x AS cell_x, y AS cell_y, n_points, region[1] AS region_x, region[2] AS region_y,
       count(*) OVER (PARTITION BY region) AS region_cells,
       (sum(n_points) OVER (PARTITION BY region))::BIGINT AS region_points
FROM dense JOIN (SELECT x, y, min(origin) AS region FROM reach GROUP BY ALL) USING (x, y)
"""
