"""Plain SQL statements of what the jobs over clicks and orders compute, for DuckDB."""

from shoplens.plans.clicks_sql import VALID_CLICKS
from shoplens.plans.orders_sql import DECODED_ORDERS

_ORDERS = DECODED_ORDERS.replace("WITH parsed", ", parsed", 1)

VISITS = VALID_CLICKS + """
, gaps AS (
  SELECT *, coalesce(event_ms - lag(event_ms) OVER w > 1800000, true)::INT AS begins FROM clicks
  WINDOW w AS (PARTITION BY user_id ORDER BY event_ms, arrival_us, partition, "offset")
), numbered AS (
  SELECT *, sum(begins) OVER w AS visit, row_number() OVER w AS place FROM gaps
  WINDOW w AS (PARTITION BY user_id ORDER BY event_ms, arrival_us, partition, "offset")
)
SELECT user_id, min(event_ms) AS start_ms, max(event_ms) AS end_ms, sum(count)::BIGINT AS clicks,
       count(DISTINCT channel_id) AS channels, count(DISTINCT nullif(product_id, '')) AS products,
       arg_min(channel_id, place) AS entry_channel, arg_max(channel_id, place) AS exit_channel
FROM numbered GROUP BY user_id, visit
"""

RELATED_PRODUCTS = VALID_CLICKS + """
, seen AS (
  SELECT DISTINCT user_id, product_id FROM clicks WHERE product_id <> ''
), pairs AS (
  SELECT a.product_id, b.product_id AS related_id, count(*) AS shared_visitors
  FROM seen a JOIN seen b ON a.user_id = b.user_id AND a.product_id <> b.product_id GROUP BY ALL
)
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY shared_visitors DESC, related_id)::INT AS rank,
       related_id, shared_visitors, visitors
FROM pairs JOIN (SELECT product_id, count(*) AS visitors FROM seen GROUP BY ALL) USING (product_id)
QUALIFY rank <= 10
"""

PRODUCT_CONVERSION = VALID_CLICKS + _ORDERS + """
, clicked AS (
  SELECT product_id, sum(count)::BIGINT AS clicks, count(DISTINCT user_id) AS visitors
  FROM clicks WHERE product_id <> '' GROUP BY ALL
), sold AS (
  SELECT c ->> 'commodityId' AS product_id, c ->> 'userId' AS user_id, pay_amount
  FROM decoded WHERE reason IS NULL AND c ->> 'commodityId' <> ''
), bought AS (
  SELECT product_id, count(*) AS orders, count(DISTINCT user_id) AS buyers, sum(pay_amount)::DOUBLE AS total_money
  FROM sold GROUP BY ALL
), met AS (
  SELECT product_id, count(DISTINCT user_id) AS visiting_buyers
  FROM sold SEMI JOIN clicks USING (product_id, user_id) GROUP BY ALL
)
SELECT product_id, coalesce(clicks, 0) AS clicks, coalesce(visitors, 0) AS visitors, coalesce(orders, 0) AS orders,
       coalesce(buyers, 0) AS buyers, coalesce(visiting_buyers, 0) AS visiting_buyers,
       coalesce(total_money, 0) AS total_money
FROM clicked FULL JOIN bought USING (product_id) LEFT JOIN met USING (product_id)
"""

CHANNEL_SALES = VALID_CLICKS + _ORDERS + """
, paid AS (
  SELECT row_number() OVER () AS id, c ->> 'userId' AS user_id, epoch_ms(pay_time) AS pay_ms, pay_amount,
         day, month, year
  FROM decoded WHERE reason IS NULL
), credited AS (
  SELECT id, any_value(pay_amount) AS pay_amount, any_value(day) AS day, any_value(month) AS month,
         any_value(year) AS year, arg_max(channel_id, (event_ms, arrival_us, partition, "offset")) AS channel_id
  FROM paid LEFT JOIN clicks ON paid.user_id = clicks.user_id AND event_ms <= pay_ms GROUP BY id
)
SELECT channel_id, grain, period, count(*) AS order_count, sum(pay_amount)::DOUBLE AS total_money
FROM (
  SELECT channel_id, 'day' AS grain, day AS period, pay_amount FROM credited
  UNION ALL SELECT channel_id, 'month', month, pay_amount FROM credited
  UNION ALL SELECT channel_id, 'year', year, pay_amount FROM credited
) GROUP BY ALL
"""
