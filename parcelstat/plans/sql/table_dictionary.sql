-- One row per raw table: declared key, rows, columns, exact duplicate rows and grain.
SELECT 'shop_orders' AS table_name, 'order_id' AS key_columns, (SELECT count(*) FROM shop_orders) AS rows, 8 AS columns,
       (SELECT count(*) FROM shop_orders) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS exact_duplicate_rows, 'one order' AS grain
UNION ALL SELECT 'shop_customers', 'customer_id', (SELECT count(*) FROM shop_customers), 5,
       (SELECT count(*) FROM shop_customers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_customers)), 'one customer record per order'
UNION ALL SELECT 'order_lines', 'order_id+order_item_id', (SELECT count(*) FROM order_lines), 7,
       (SELECT count(*) FROM order_lines) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)), 'one item within an order'
UNION ALL SELECT 'order_payments', 'order_id+payment_sequential', (SELECT count(*) FROM order_payments), 5,
       (SELECT count(*) FROM order_payments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_payments)), 'one payment of an order'
UNION ALL SELECT 'order_reviews', 'review_id+order_id', (SELECT count(*) FROM order_reviews), 7,
       (SELECT count(*) FROM order_reviews) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_reviews)), 'one review on an order'
UNION ALL SELECT 'products', 'product_id', (SELECT count(*) FROM products), 9,
       (SELECT count(*) FROM products) - (SELECT count(*) FROM (SELECT DISTINCT * FROM products)), 'one product'
UNION ALL SELECT 'sellers', 'seller_id', (SELECT count(*) FROM sellers), 4,
       (SELECT count(*) FROM sellers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sellers)), 'one seller'
UNION ALL SELECT 'zip_points', 'none', (SELECT count(*) FROM zip_points), 5,
       (SELECT count(*) FROM zip_points) - (SELECT count(*) FROM (SELECT DISTINCT * FROM zip_points)), 'one geolocation point of a zip prefix'
UNION ALL SELECT 'category_names', 'product_category_name', (SELECT count(*) FROM category_names), 2,
       (SELECT count(*) FROM category_names) - (SELECT count(*) FROM (SELECT DISTINCT * FROM category_names)), 'one product category with its English name'
