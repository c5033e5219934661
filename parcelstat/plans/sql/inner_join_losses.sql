-- Matched and dropped rows of three inner joins with delivered orders.
WITH o AS (SELECT order_id, customer_id FROM shop_orders WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL),
s AS (SELECT order_id FROM order_lines GROUP BY order_id HAVING count(DISTINCT seller_id) = 1),
r AS (SELECT DISTINCT order_id FROM order_reviews)
SELECT right_side, left_rows, right_rows, joined_rows, left_rows - joined_rows AS left_dropped, right_dropped FROM (
  SELECT 'latest_reviews' AS right_side, (SELECT count(*) FROM o) AS left_rows, (SELECT count(*) FROM r) AS right_rows,
         (SELECT count(*) FROM o WHERE order_id IN (FROM r)) AS joined_rows,
         (SELECT count(*) FROM r WHERE NOT EXISTS (FROM o WHERE o.order_id = r.order_id)) AS right_dropped
  UNION ALL
  SELECT 'customers', (SELECT count(*) FROM o), (SELECT count(*) FROM shop_customers),
         (SELECT count(*) FROM o WHERE EXISTS (FROM shop_customers c WHERE c.customer_id = o.customer_id)),
         (SELECT count(*) FROM shop_customers c WHERE NOT EXISTS (FROM o WHERE o.customer_id = c.customer_id))
  UNION ALL
  SELECT 'single_seller_orders', (SELECT count(*) FROM o), (SELECT count(*) FROM s), (SELECT count(*) FROM o WHERE order_id IN (FROM s)),
         (SELECT count(*) FROM s WHERE NOT EXISTS (FROM o WHERE o.order_id = s.order_id))
)
