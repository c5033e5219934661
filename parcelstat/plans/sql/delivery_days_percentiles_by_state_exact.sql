-- Exact 10th, 50th and 90th percentile of delivery days per customer state.
WITH d AS (
  SELECT c.customer_state,
         date_diff('microsecond', o.order_purchase_timestamp, o.order_delivered_customer_date) / 86400000000.0 AS total_days
  FROM shop_orders o JOIN shop_customers c ON c.customer_id = o.customer_id
  WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
    AND c.customer_state IS NOT NULL
)
SELECT customer_state, count(*) AS orders,
       quantile_cont(total_days, 0.1) AS p10_days,
       quantile_cont(total_days, 0.5) AS median_days,
       quantile_cont(total_days, 0.9) AS p90_days
FROM d GROUP BY customer_state
