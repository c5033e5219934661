-- Delivered orders, late count, rate and median delivery days per customer state.
WITH d AS (
  SELECT c.customer_state,
         o.order_delivered_customer_date::DATE > o.order_estimated_delivery_date::DATE AS is_late,
         date_diff('microsecond', o.order_purchase_timestamp, o.order_delivered_customer_date) / 86400000000.0 AS total_days
  FROM shop_orders o JOIN shop_customers c ON c.customer_id = o.customer_id
  WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
    AND c.customer_state IS NOT NULL
)
SELECT customer_state, count(*) AS orders, count(*) FILTER (WHERE is_late) AS late_orders,
       count(*) FILTER (WHERE is_late) / count(*)::DOUBLE AS late_rate,
       quantile_cont(total_days, 0.5) AS median_delivery_days,
       100.0 * count(*) FILTER (WHERE is_late) / count(*)::DOUBLE AS late_rate_pct
FROM d GROUP BY customer_state
