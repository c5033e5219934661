-- Rows and columns of each raw source as loaded.
SELECT 'shop_orders' AS table_name, count(*) AS row_count, 8 AS column_count FROM shop_orders
UNION ALL SELECT 'shop_customers', count(*), 5 FROM shop_customers
UNION ALL SELECT 'order_lines', count(*), 7 FROM order_lines
UNION ALL SELECT 'order_payments', count(*), 5 FROM order_payments
UNION ALL SELECT 'order_reviews', count(*), 7 FROM order_reviews
UNION ALL SELECT 'products', count(*), 9 FROM products
UNION ALL SELECT 'sellers', count(*), 4 FROM sellers
UNION ALL SELECT 'zip_points', count(*), 5 FROM zip_points
UNION ALL SELECT 'category_names', count(*), 2 FROM category_names
