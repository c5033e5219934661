-- Late orders per seller beside those expected from each order's state and purchase month.
WITH s AS (SELECT order_id, min(seller_id) AS seller_id FROM order_lines GROUP BY order_id HAVING count(DISTINCT seller_id) = 1),
b AS (
  SELECT s.seller_id, coalesce(order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE, false) AS late,
         avg(coalesce(order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE, false)::INTEGER) OVER (PARTITION BY c.customer_state, date_trunc('month', order_purchase_timestamp)) AS expected
  FROM shop_orders o JOIN s ON s.order_id = o.order_id JOIN shop_customers c ON c.customer_id = o.customer_id WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL AND c.customer_state IS NOT NULL
)
SELECT seller_id, count(*) AS orders, count(*) FILTER (late) AS late_orders, sum(expected) AS expected_late_orders,
       CASE WHEN sum(expected) > 0 THEN count(*) FILTER (late) / sum(expected) END AS lateness_ratio
FROM b GROUP BY seller_id
