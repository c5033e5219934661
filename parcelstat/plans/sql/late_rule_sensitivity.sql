-- Calendar-day versus exact-time late rates, with and without suspicious bulk-dated orders.
WITH d AS (
  SELECT order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE AS cal,
         order_delivered_customer_date > order_estimated_delivery_date AS ex,
         order_delivered_customer_date::DATE = DATE '2017-09-19'
           AND date_diff('microsecond', order_purchase_timestamp, order_delivered_customer_date) / 86400000000.0 > 60 AS susp
  FROM shop_orders WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
), s AS (
  SELECT 'all' AS scope, count(*) AS orders, count(*) FILTER (WHERE cal) AS late_calendar,
         count(*) FILTER (WHERE ex) AS late_exact FROM d
  UNION ALL
  SELECT 'without_suspicious', count(*), count(*) FILTER (WHERE cal), count(*) FILTER (WHERE ex)
  FROM d WHERE NOT coalesce(susp, false)
)
SELECT scope, orders, late_calendar, late_exact,
       100.0 * late_calendar / nullif(orders, 0) AS late_rate_calendar_pct,
       100.0 * late_exact / nullif(orders, 0) AS late_rate_exact_pct
FROM s
