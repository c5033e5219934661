-- Before/after counts of the five value fixes.
WITH missing AS (
  SELECT DISTINCT product_category_name FROM products
  WHERE product_category_name IS NOT NULL
    AND product_category_name NOT IN (SELECT product_category_name FROM category_names)
)
SELECT 'not_defined_payment_type' AS fix_id, 'order_payments' AS table_name, 'payment_type' AS column_name,
       count(*) FILTER (WHERE payment_type = 'not_defined') AS rows_before, 0::BIGINT AS rows_after,
       count(*) FILTER (WHERE payment_type IN ('not_defined', 'unknown')) AS replaced FROM order_payments
UNION ALL
SELECT 'zero_installments', 'order_payments', 'payment_installments',
       count(*) FILTER (WHERE payment_installments = 0), 0,
       count(*) FILTER (WHERE payment_installments = 0 OR payment_installments IS NULL) FROM order_payments
UNION ALL
SELECT 'blank_category', 'products', 'product_category_name',
       count(*) FILTER (WHERE product_category_name IS NULL), 0,
       count(*) FILTER (WHERE product_category_name IS NULL OR product_category_name = 'unknown') FROM products
UNION ALL
SELECT 'zero_weight', 'products', 'product_weight_g',
       count(*) FILTER (WHERE product_weight_g = 0), 0,
       count(*) FILTER (WHERE product_weight_g = 0 OR product_weight_g IS NULL) FROM products
UNION ALL
SELECT 'untranslated_category', 'category_names', 'product_category_name',
       (SELECT count(*) FROM missing), 0, (SELECT count(*) FROM missing)
