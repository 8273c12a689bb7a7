"""Plain SQL statements of what the order jobs compute, for cross-checking on DuckDB."""

# Order rows decoded and checked; ``reason`` is null for usable rows.
DECODED_ORDERS = r"""
WITH parsed AS (
  SELECT row_key,
         CASE WHEN json_valid(cells) AND json_type(cells::JSON) = 'OBJECT'
              THEN cells::JSON END AS c
  FROM order_rows
), fields AS (
  SELECT row_key, c,
         c ->> 'payMethod' AS pay_method,
         TRY_CAST(c ->> 'payAmount' AS DOUBLE) AS amount_double,
         TRY_CAST(TRY_CAST(c ->> 'payAmount' AS DOUBLE) AS DECIMAL(28,2)) AS pay_amount,
         TRY_STRPTIME(substr(c ->> 'payTime', 1, 19), '%Y-%m-%d %H:%M:%S') AS pay_time
  FROM parsed
), decoded AS (
  SELECT *,
         CASE WHEN c IS NULL THEN 'bad_json'
              WHEN pay_time IS NULL OR length(substr(c ->> 'payTime', 1, 19)) < 19 THEN 'bad_pay_time'
              WHEN pay_amount IS NULL THEN 'bad_pay_amount' END AS reason,
         strftime(pay_time, '%Y%m%d') AS day, strftime(pay_time, '%Y%m') AS month,
         strftime(pay_time, '%Y') AS year
  FROM fields
)
"""

ORDER_REJECTS = DECODED_ORDERS + "SELECT row_key, reason FROM decoded WHERE reason IS NOT NULL"

PAY_METHOD_REPORT = DECODED_ORDERS + """
SELECT pay_method, grain, period, count(*)::BIGINT AS order_count,
       sum(pay_amount)::DOUBLE AS total_money
FROM (
  SELECT pay_method, 'day' AS grain, day AS period, pay_amount FROM decoded WHERE reason IS NULL
  UNION ALL SELECT pay_method, 'month', month, pay_amount FROM decoded WHERE reason IS NULL
  UNION ALL SELECT pay_method, 'year', year, pay_amount FROM decoded WHERE reason IS NULL
) GROUP BY ALL
"""

_MONEY = "TRY_CAST(TRY_CAST(c ->> '{0}' AS DOUBLE) AS DECIMAL(18,2))"

ORDER_WIDE = DECODED_ORDERS + f"""
SELECT row_key, c ->> 'orderId' AS order_id, c ->> 'userId' AS user_id,
       c ->> 'merchantId' AS merchant_id, c ->> 'commodityId' AS commodity_id,
       c ->> 'activityNum' AS activity_num, pay_method,
       {_MONEY.format('orderAmount')} AS order_amount,
       TRY_CAST(pay_amount AS DECIMAL(18,2)) AS pay_amount,
       {_MONEY.format('benefitAmount')} AS benefit_amount,
       {_MONEY.format('voucherAmount')} AS voucher_amount,
       pay_time,
       CASE WHEN length(substr(c ->> 'createTime', 1, 19)) = 19
            THEN TRY_STRPTIME(substr(c ->> 'createTime', 1, 19), '%Y-%m-%d %H:%M:%S') END
         AS create_time,
       day, month, year
FROM decoded WHERE reason IS NULL
"""
