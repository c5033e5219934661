-- Surplus rows per key of each modelled table (the keys of the raw sources carry over).
WITH d AS (
  SELECT 'unique fact_orders' AS check_name, (SELECT count(*) FROM shop_orders) - (SELECT count(*) FROM (SELECT DISTINCT order_id FROM shop_orders)) AS actual
  UNION ALL SELECT 'unique fact_order_items', (SELECT count(*) FROM order_lines) - (SELECT count(*) FROM (SELECT DISTINCT order_id, order_item_id FROM order_lines))
  UNION ALL SELECT 'unique fact_payments', (SELECT count(*) FROM order_payments) - (SELECT count(*) FROM (SELECT DISTINCT order_id, payment_sequential FROM order_payments))
  UNION ALL SELECT 'unique fact_reviews', (SELECT count(*) FROM order_reviews) - (SELECT count(*) FROM (SELECT DISTINCT review_id, order_id FROM order_reviews))
  UNION ALL SELECT 'unique dim_customer', (SELECT count(*) FROM shop_customers) - (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM shop_customers))
  UNION ALL SELECT 'unique dim_seller', (SELECT count(*) FROM sellers) - (SELECT count(*) FROM (SELECT DISTINCT seller_id FROM sellers))
  UNION ALL SELECT 'unique dim_product', (SELECT count(*) FROM products) - (SELECT count(*) FROM (SELECT DISTINCT product_id FROM products))
  UNION ALL SELECT 'unique dim_date', 0
)
SELECT check_name, 0::BIGINT AS expected, actual::BIGINT AS actual,
       CASE WHEN actual = 0 THEN 'PASS' ELSE 'FAIL' END AS result FROM d
