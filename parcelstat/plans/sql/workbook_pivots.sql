-- Delivered orders summarised by purchase month, customer state and lateness band.
WITH d AS (
  SELECT strftime(o.order_purchase_timestamp, '%Y-%m') AS month, c.customer_state AS state,
         date_diff('day', o.order_estimated_delivery_date::DATE, o.order_delivered_customer_date::DATE) AS v,
         o.order_delivered_customer_date::DATE > o.order_estimated_delivery_date::DATE AS late,
         date_diff('microsecond', o.order_purchase_timestamp, o.order_delivered_customer_date) / 86400000000.0 AS days
  FROM shop_orders o LEFT JOIN shop_customers c ON c.customer_id = o.customer_id
  WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
), b AS (
  SELECT *, CASE WHEN v > -10000 AND v <= -1 THEN 'Early' WHEN v > -1 AND v <= 0 THEN 'On the day'
                 WHEN v > 0 AND v <= 3 THEN '1-3 days late' WHEN v > 3 AND v <= 7 THEN '4-7 days late'
                 WHEN v > 7 AND v <= 14 THEN '8-14 days late' WHEN v > 14 AND v <= 10000 THEN '15+ days late' END AS band
  FROM d
), u AS (
  SELECT 'month' AS dimension, month AS value, late, days FROM b
  UNION ALL SELECT 'state', state, late, days FROM b
  UNION ALL SELECT 'lateness', band, late, days FROM b
)
SELECT dimension, value, count(*) AS orders, count(*) FILTER (WHERE late) AS late_orders,
       100.0 * count(*) FILTER (WHERE late) / count(*) AS late_rate_pct,
       avg(days) AS avg_delivery_days, quantile_cont(days, 0.5) AS median_delivery_days
FROM u WHERE value IS NOT NULL GROUP BY dimension, value
