-- Fact references without a dimension row.
WITH d AS (
  SELECT 'customers in dim_customer' AS check_name,
         (SELECT count(*) FROM shop_orders o WHERE o.customer_id IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = o.customer_id)) AS actual
  UNION ALL SELECT 'sellers in dim_seller',
         (SELECT count(*) FROM order_lines l WHERE l.seller_id IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM sellers s WHERE s.seller_id = l.seller_id))
  UNION ALL SELECT 'products in dim_product',
         (SELECT count(*) FROM order_lines l WHERE l.product_id IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = l.product_id))
)
SELECT check_name, 0::BIGINT AS expected, actual, CASE WHEN actual = 0 THEN 'PASS' ELSE 'FAIL' END AS result FROM d
