-- Every reference between raw tables: blanks, unmatched rows and values.
SELECT *, CASE WHEN unmatched_rows = 0 THEN 'OK' ELSE 'BROKEN' END AS status FROM (
SELECT 'order_lines.order_id' AS child, 'shop_orders.order_id' AS parent, (SELECT count(*) FROM order_lines) AS child_rows,
       (SELECT count(*) FROM order_lines WHERE order_id IS NULL) AS blank_rows, (SELECT count(*) FROM (SELECT order_id AS v FROM order_lines WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL))) AS unmatched_rows,
       (SELECT count(DISTINCT v) FROM (SELECT order_id AS v FROM order_lines WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL))) AS unmatched_values
UNION ALL
SELECT 'order_payments.order_id' AS child, 'shop_orders.order_id' AS parent, (SELECT count(*) FROM order_payments) AS child_rows,
       (SELECT count(*) FROM order_payments WHERE order_id IS NULL) AS blank_rows, (SELECT count(*) FROM (SELECT order_id AS v FROM order_payments WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL))) AS unmatched_rows,
       (SELECT count(DISTINCT v) FROM (SELECT order_id AS v FROM order_payments WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL))) AS unmatched_values
UNION ALL
SELECT 'order_reviews.order_id' AS child, 'shop_orders.order_id' AS parent, (SELECT count(*) FROM order_reviews) AS child_rows,
       (SELECT count(*) FROM order_reviews WHERE order_id IS NULL) AS blank_rows, (SELECT count(*) FROM (SELECT order_id AS v FROM order_reviews WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL))) AS unmatched_rows,
       (SELECT count(DISTINCT v) FROM (SELECT order_id AS v FROM order_reviews WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL))) AS unmatched_values
UNION ALL
SELECT 'shop_orders.customer_id' AS child, 'shop_customers.customer_id' AS parent, (SELECT count(*) FROM shop_orders) AS child_rows,
       (SELECT count(*) FROM shop_orders WHERE customer_id IS NULL) AS blank_rows, (SELECT count(*) FROM (SELECT customer_id AS v FROM shop_orders WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL))) AS unmatched_rows,
       (SELECT count(DISTINCT v) FROM (SELECT customer_id AS v FROM shop_orders WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL))) AS unmatched_values
UNION ALL
SELECT 'order_lines.product_id' AS child, 'products.product_id' AS parent, (SELECT count(*) FROM order_lines) AS child_rows,
       (SELECT count(*) FROM order_lines WHERE product_id IS NULL) AS blank_rows, (SELECT count(*) FROM (SELECT product_id AS v FROM order_lines WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL))) AS unmatched_rows,
       (SELECT count(DISTINCT v) FROM (SELECT product_id AS v FROM order_lines WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL))) AS unmatched_values
UNION ALL
SELECT 'order_lines.seller_id' AS child, 'sellers.seller_id' AS parent, (SELECT count(*) FROM order_lines) AS child_rows,
       (SELECT count(*) FROM order_lines WHERE seller_id IS NULL) AS blank_rows, (SELECT count(*) FROM (SELECT seller_id AS v FROM order_lines WHERE seller_id IS NOT NULL AND seller_id NOT IN (SELECT seller_id FROM sellers WHERE seller_id IS NOT NULL))) AS unmatched_rows,
       (SELECT count(DISTINCT v) FROM (SELECT seller_id AS v FROM order_lines WHERE seller_id IS NOT NULL AND seller_id NOT IN (SELECT seller_id FROM sellers WHERE seller_id IS NOT NULL))) AS unmatched_values
UNION ALL
SELECT 'products.product_category_name' AS child, 'category_names.product_category_name' AS parent, (SELECT count(*) FROM products) AS child_rows,
       (SELECT count(*) FROM products WHERE product_category_name IS NULL) AS blank_rows, (SELECT count(*) FROM (SELECT product_category_name AS v FROM products WHERE product_category_name IS NOT NULL AND product_category_name NOT IN (SELECT product_category_name FROM category_names WHERE product_category_name IS NOT NULL))) AS unmatched_rows,
       (SELECT count(DISTINCT v) FROM (SELECT product_category_name AS v FROM products WHERE product_category_name IS NOT NULL AND product_category_name NOT IN (SELECT product_category_name FROM category_names WHERE product_category_name IS NOT NULL))) AS unmatched_values
UNION ALL
SELECT 'shop_customers.customer_zip_code_prefix' AS child, 'zip_points.geolocation_zip_code_prefix' AS parent, (SELECT count(*) FROM shop_customers) AS child_rows,
       (SELECT count(*) FROM shop_customers WHERE customer_zip_code_prefix IS NULL) AS blank_rows, (SELECT count(*) FROM (SELECT customer_zip_code_prefix AS v FROM shop_customers WHERE customer_zip_code_prefix IS NOT NULL AND customer_zip_code_prefix NOT IN (SELECT geolocation_zip_code_prefix FROM zip_points WHERE geolocation_zip_code_prefix IS NOT NULL))) AS unmatched_rows,
       (SELECT count(DISTINCT v) FROM (SELECT customer_zip_code_prefix AS v FROM shop_customers WHERE customer_zip_code_prefix IS NOT NULL AND customer_zip_code_prefix NOT IN (SELECT geolocation_zip_code_prefix FROM zip_points WHERE geolocation_zip_code_prefix IS NOT NULL))) AS unmatched_values
UNION ALL
SELECT 'sellers.seller_zip_code_prefix' AS child, 'zip_points.geolocation_zip_code_prefix' AS parent, (SELECT count(*) FROM sellers) AS child_rows,
       (SELECT count(*) FROM sellers WHERE seller_zip_code_prefix IS NULL) AS blank_rows, (SELECT count(*) FROM (SELECT seller_zip_code_prefix AS v FROM sellers WHERE seller_zip_code_prefix IS NOT NULL AND seller_zip_code_prefix NOT IN (SELECT geolocation_zip_code_prefix FROM zip_points WHERE geolocation_zip_code_prefix IS NOT NULL))) AS unmatched_rows,
       (SELECT count(DISTINCT v) FROM (SELECT seller_zip_code_prefix AS v FROM sellers WHERE seller_zip_code_prefix IS NOT NULL AND seller_zip_code_prefix NOT IN (SELECT geolocation_zip_code_prefix FROM zip_points WHERE geolocation_zip_code_prefix IS NOT NULL))) AS unmatched_values
)
