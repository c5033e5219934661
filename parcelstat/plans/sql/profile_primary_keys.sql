-- Candidate keys: rows, distinct key tuples (nulls equal), surplus rows and status.
WITH k AS (
  SELECT 'shop_orders' AS table_name, 'order_id' AS key_columns, (SELECT count(*) FROM shop_orders) AS rows, (SELECT count(*) FROM (SELECT DISTINCT order_id FROM shop_orders)) AS distinct_keys
  UNION ALL SELECT 'shop_customers', 'customer_id', (SELECT count(*) FROM shop_customers), (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM shop_customers))
  UNION ALL SELECT 'order_lines', 'order_id+order_item_id', (SELECT count(*) FROM order_lines), (SELECT count(*) FROM (SELECT DISTINCT order_id, order_item_id FROM order_lines))
  UNION ALL SELECT 'order_payments', 'order_id+payment_sequential', (SELECT count(*) FROM order_payments), (SELECT count(*) FROM (SELECT DISTINCT order_id, payment_sequential FROM order_payments))
  UNION ALL SELECT 'order_reviews', 'review_id+order_id', (SELECT count(*) FROM order_reviews), (SELECT count(*) FROM (SELECT DISTINCT review_id, order_id FROM order_reviews))
  UNION ALL SELECT 'products', 'product_id', (SELECT count(*) FROM products), (SELECT count(*) FROM (SELECT DISTINCT product_id FROM products))
  UNION ALL SELECT 'sellers', 'seller_id', (SELECT count(*) FROM sellers), (SELECT count(*) FROM (SELECT DISTINCT seller_id FROM sellers))
  UNION ALL SELECT 'category_names', 'product_category_name', (SELECT count(*) FROM category_names), (SELECT count(*) FROM (SELECT DISTINCT product_category_name FROM category_names))
  UNION ALL SELECT 'order_reviews', 'review_id', (SELECT count(*) FROM order_reviews), (SELECT count(*) FROM (SELECT DISTINCT review_id FROM order_reviews))
  UNION ALL SELECT 'zip_points', 'geolocation_zip_code_prefix', (SELECT count(*) FROM zip_points), (SELECT count(*) FROM (SELECT DISTINCT geolocation_zip_code_prefix FROM zip_points))
)
SELECT table_name, key_columns, rows, distinct_keys, rows - distinct_keys AS duplicate_keys,
       CASE WHEN rows = distinct_keys THEN 'UNIQUE' ELSE 'NOT UNIQUE' END AS status
FROM k
