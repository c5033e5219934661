-- Measured cardinality and match percentage of every reference.
SELECT 'order_lines.order_id' AS child, 'shop_orders.order_id' AS parent,
       CASE WHEN (SELECT max(n) FROM (SELECT count(*) AS n FROM shop_orders GROUP BY order_id)) > 1 THEN 'many-to-many'
            WHEN coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM order_lines WHERE order_id IS NOT NULL GROUP BY order_id)), 0) <= 1 THEN 'one-to-one'
            ELSE 'many-to-one' END AS cardinality,
       100.0 * (SELECT count(*) FROM order_lines WHERE order_id IN (SELECT order_id FROM shop_orders)) / nullif((SELECT count(*) FROM order_lines WHERE order_id IS NOT NULL), 0) AS matched_pct
UNION ALL
SELECT 'order_payments.order_id' AS child, 'shop_orders.order_id' AS parent,
       CASE WHEN (SELECT max(n) FROM (SELECT count(*) AS n FROM shop_orders GROUP BY order_id)) > 1 THEN 'many-to-many'
            WHEN coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM order_payments WHERE order_id IS NOT NULL GROUP BY order_id)), 0) <= 1 THEN 'one-to-one'
            ELSE 'many-to-one' END AS cardinality,
       100.0 * (SELECT count(*) FROM order_payments WHERE order_id IN (SELECT order_id FROM shop_orders)) / nullif((SELECT count(*) FROM order_payments WHERE order_id IS NOT NULL), 0) AS matched_pct
UNION ALL
SELECT 'order_reviews.order_id' AS child, 'shop_orders.order_id' AS parent,
       CASE WHEN (SELECT max(n) FROM (SELECT count(*) AS n FROM shop_orders GROUP BY order_id)) > 1 THEN 'many-to-many'
            WHEN coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM order_reviews WHERE order_id IS NOT NULL GROUP BY order_id)), 0) <= 1 THEN 'one-to-one'
            ELSE 'many-to-one' END AS cardinality,
       100.0 * (SELECT count(*) FROM order_reviews WHERE order_id IN (SELECT order_id FROM shop_orders)) / nullif((SELECT count(*) FROM order_reviews WHERE order_id IS NOT NULL), 0) AS matched_pct
UNION ALL
SELECT 'shop_orders.customer_id' AS child, 'shop_customers.customer_id' AS parent,
       CASE WHEN (SELECT max(n) FROM (SELECT count(*) AS n FROM shop_customers GROUP BY customer_id)) > 1 THEN 'many-to-many'
            WHEN coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM shop_orders WHERE customer_id IS NOT NULL GROUP BY customer_id)), 0) <= 1 THEN 'one-to-one'
            ELSE 'many-to-one' END AS cardinality,
       100.0 * (SELECT count(*) FROM shop_orders WHERE customer_id IN (SELECT customer_id FROM shop_customers)) / nullif((SELECT count(*) FROM shop_orders WHERE customer_id IS NOT NULL), 0) AS matched_pct
UNION ALL
SELECT 'order_lines.product_id' AS child, 'products.product_id' AS parent,
       CASE WHEN (SELECT max(n) FROM (SELECT count(*) AS n FROM products GROUP BY product_id)) > 1 THEN 'many-to-many'
            WHEN coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM order_lines WHERE product_id IS NOT NULL GROUP BY product_id)), 0) <= 1 THEN 'one-to-one'
            ELSE 'many-to-one' END AS cardinality,
       100.0 * (SELECT count(*) FROM order_lines WHERE product_id IN (SELECT product_id FROM products)) / nullif((SELECT count(*) FROM order_lines WHERE product_id IS NOT NULL), 0) AS matched_pct
UNION ALL
SELECT 'order_lines.seller_id' AS child, 'sellers.seller_id' AS parent,
       CASE WHEN (SELECT max(n) FROM (SELECT count(*) AS n FROM sellers GROUP BY seller_id)) > 1 THEN 'many-to-many'
            WHEN coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM order_lines WHERE seller_id IS NOT NULL GROUP BY seller_id)), 0) <= 1 THEN 'one-to-one'
            ELSE 'many-to-one' END AS cardinality,
       100.0 * (SELECT count(*) FROM order_lines WHERE seller_id IN (SELECT seller_id FROM sellers)) / nullif((SELECT count(*) FROM order_lines WHERE seller_id IS NOT NULL), 0) AS matched_pct
UNION ALL
SELECT 'products.product_category_name' AS child, 'category_names.product_category_name' AS parent,
       CASE WHEN (SELECT max(n) FROM (SELECT count(*) AS n FROM category_names GROUP BY product_category_name)) > 1 THEN 'many-to-many'
            WHEN coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM products WHERE product_category_name IS NOT NULL GROUP BY product_category_name)), 0) <= 1 THEN 'one-to-one'
            ELSE 'many-to-one' END AS cardinality,
       100.0 * (SELECT count(*) FROM products WHERE product_category_name IN (SELECT product_category_name FROM category_names)) / nullif((SELECT count(*) FROM products WHERE product_category_name IS NOT NULL), 0) AS matched_pct
UNION ALL
SELECT 'shop_customers.customer_zip_code_prefix' AS child, 'zip_points.geolocation_zip_code_prefix' AS parent,
       CASE WHEN (SELECT max(n) FROM (SELECT count(*) AS n FROM zip_points GROUP BY geolocation_zip_code_prefix)) > 1 THEN 'many-to-many'
            WHEN coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM shop_customers WHERE customer_zip_code_prefix IS NOT NULL GROUP BY customer_zip_code_prefix)), 0) <= 1 THEN 'one-to-one'
            ELSE 'many-to-one' END AS cardinality,
       100.0 * (SELECT count(*) FROM shop_customers WHERE customer_zip_code_prefix IN (SELECT geolocation_zip_code_prefix FROM zip_points)) / nullif((SELECT count(*) FROM shop_customers WHERE customer_zip_code_prefix IS NOT NULL), 0) AS matched_pct
UNION ALL
SELECT 'sellers.seller_zip_code_prefix' AS child, 'zip_points.geolocation_zip_code_prefix' AS parent,
       CASE WHEN (SELECT max(n) FROM (SELECT count(*) AS n FROM zip_points GROUP BY geolocation_zip_code_prefix)) > 1 THEN 'many-to-many'
            WHEN coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM sellers WHERE seller_zip_code_prefix IS NOT NULL GROUP BY seller_zip_code_prefix)), 0) <= 1 THEN 'one-to-one'
            ELSE 'many-to-one' END AS cardinality,
       100.0 * (SELECT count(*) FROM sellers WHERE seller_zip_code_prefix IN (SELECT geolocation_zip_code_prefix FROM zip_points)) / nullif((SELECT count(*) FROM sellers WHERE seller_zip_code_prefix IS NOT NULL), 0) AS matched_pct
