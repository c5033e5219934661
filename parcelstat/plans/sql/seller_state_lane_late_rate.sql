-- Delivered single-seller orders per (seller state, customer state) lane.
WITH one_seller AS (
  SELECT order_id, min(seller_id) AS seller_id
  FROM order_lines GROUP BY order_id HAVING count(DISTINCT seller_id) = 1
), d AS (
  SELECT s.seller_state, c.customer_state,
         coalesce(o.order_delivered_customer_date::DATE > o.order_estimated_delivery_date::DATE, false) AS is_late,
         date_diff('microsecond', o.order_purchase_timestamp, o.order_delivered_customer_date) / 86400000000.0 AS total_days
  FROM shop_orders o
  JOIN shop_customers c ON c.customer_id = o.customer_id
  JOIN one_seller l ON l.order_id = o.order_id
  JOIN sellers s ON s.seller_id = l.seller_id
  WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
    AND c.customer_state IS NOT NULL AND s.seller_state IS NOT NULL
)
SELECT seller_state, customer_state, seller_state = customer_state AS same_state,
       count(*) AS orders, count(*) FILTER (WHERE is_late) AS late_orders,
       100.0 * count(*) FILTER (WHERE is_late) / count(*)::DOUBLE AS late_rate_pct,
       quantile_cont(total_days, 0.5) AS median_delivery_days
FROM d GROUP BY seller_state, customer_state
