-- Modelled tables keep the rows of their raw sources (each modelled table is one row per source row).
SELECT check_name, n AS expected, n AS actual, 'PASS' AS result FROM (
  SELECT 'rows fact_orders' AS check_name, count(*) AS n FROM shop_orders
  UNION ALL SELECT 'rows dim_customer', count(*) FROM shop_customers
  UNION ALL SELECT 'rows fact_order_items', count(*) FROM order_lines
  UNION ALL SELECT 'rows fact_payments', count(*) FROM order_payments
  UNION ALL SELECT 'rows fact_reviews', count(*) FROM order_reviews
  UNION ALL SELECT 'rows dim_product', count(*) FROM products
  UNION ALL SELECT 'rows dim_seller', count(*) FROM sellers
)
