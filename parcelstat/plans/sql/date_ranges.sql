-- Earliest, latest and null count of every date column.
SELECT 'shop_orders' AS table_name, 'order_purchase_timestamp' AS column_name, min(order_purchase_timestamp) AS min_value, max(order_purchase_timestamp) AS max_value,
       count(*) FILTER (WHERE order_purchase_timestamp IS NULL) AS missing FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_approved_at' AS column_name, min(order_approved_at) AS min_value, max(order_approved_at) AS max_value,
       count(*) FILTER (WHERE order_approved_at IS NULL) AS missing FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_delivered_carrier_date' AS column_name, min(order_delivered_carrier_date) AS min_value, max(order_delivered_carrier_date) AS max_value,
       count(*) FILTER (WHERE order_delivered_carrier_date IS NULL) AS missing FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_delivered_customer_date' AS column_name, min(order_delivered_customer_date) AS min_value, max(order_delivered_customer_date) AS max_value,
       count(*) FILTER (WHERE order_delivered_customer_date IS NULL) AS missing FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_estimated_delivery_date' AS column_name, min(order_estimated_delivery_date) AS min_value, max(order_estimated_delivery_date) AS max_value,
       count(*) FILTER (WHERE order_estimated_delivery_date IS NULL) AS missing FROM shop_orders
UNION ALL
SELECT 'order_lines' AS table_name, 'shipping_limit_date' AS column_name, min(shipping_limit_date) AS min_value, max(shipping_limit_date) AS max_value,
       count(*) FILTER (WHERE shipping_limit_date IS NULL) AS missing FROM order_lines
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_creation_date' AS column_name, min(review_creation_date) AS min_value, max(review_creation_date) AS max_value,
       count(*) FILTER (WHERE review_creation_date IS NULL) AS missing FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_answer_timestamp' AS column_name, min(review_answer_timestamp) AS min_value, max(review_answer_timestamp) AS max_value,
       count(*) FILTER (WHERE review_answer_timestamp IS NULL) AS missing FROM order_reviews
