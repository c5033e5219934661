-- Exact duplicate rows of every raw table (nulls equal to nulls).
SELECT 'shop_orders' AS table_name, coalesce(sum(n), 0)::BIGINT AS rows, count(*) AS distinct_rows,
       coalesce(sum(n) - count(*), 0)::BIGINT AS duplicate_rows, count(*) FILTER (WHERE n > 1) AS duplicated_groups
FROM (SELECT count(*) AS n FROM shop_orders GROUP BY order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date)
UNION ALL
SELECT 'shop_customers' AS table_name, coalesce(sum(n), 0)::BIGINT AS rows, count(*) AS distinct_rows,
       coalesce(sum(n) - count(*), 0)::BIGINT AS duplicate_rows, count(*) FILTER (WHERE n > 1) AS duplicated_groups
FROM (SELECT count(*) AS n FROM shop_customers GROUP BY customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state)
UNION ALL
SELECT 'order_lines' AS table_name, coalesce(sum(n), 0)::BIGINT AS rows, count(*) AS distinct_rows,
       coalesce(sum(n) - count(*), 0)::BIGINT AS duplicate_rows, count(*) FILTER (WHERE n > 1) AS duplicated_groups
FROM (SELECT count(*) AS n FROM order_lines GROUP BY order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value)
UNION ALL
SELECT 'order_payments' AS table_name, coalesce(sum(n), 0)::BIGINT AS rows, count(*) AS distinct_rows,
       coalesce(sum(n) - count(*), 0)::BIGINT AS duplicate_rows, count(*) FILTER (WHERE n > 1) AS duplicated_groups
FROM (SELECT count(*) AS n FROM order_payments GROUP BY order_id, payment_sequential, payment_type, payment_installments, payment_value)
UNION ALL
SELECT 'order_reviews' AS table_name, coalesce(sum(n), 0)::BIGINT AS rows, count(*) AS distinct_rows,
       coalesce(sum(n) - count(*), 0)::BIGINT AS duplicate_rows, count(*) FILTER (WHERE n > 1) AS duplicated_groups
FROM (SELECT count(*) AS n FROM order_reviews GROUP BY review_id, order_id, review_score, review_comment_title, review_comment_message, review_creation_date, review_answer_timestamp)
UNION ALL
SELECT 'products' AS table_name, coalesce(sum(n), 0)::BIGINT AS rows, count(*) AS distinct_rows,
       coalesce(sum(n) - count(*), 0)::BIGINT AS duplicate_rows, count(*) FILTER (WHERE n > 1) AS duplicated_groups
FROM (SELECT count(*) AS n FROM products GROUP BY product_id, product_category_name, product_name_lenght, product_description_lenght, product_photos_qty, product_weight_g, product_length_cm, product_height_cm, product_width_cm)
UNION ALL
SELECT 'sellers' AS table_name, coalesce(sum(n), 0)::BIGINT AS rows, count(*) AS distinct_rows,
       coalesce(sum(n) - count(*), 0)::BIGINT AS duplicate_rows, count(*) FILTER (WHERE n > 1) AS duplicated_groups
FROM (SELECT count(*) AS n FROM sellers GROUP BY seller_id, seller_zip_code_prefix, seller_city, seller_state)
UNION ALL
SELECT 'zip_points' AS table_name, coalesce(sum(n), 0)::BIGINT AS rows, count(*) AS distinct_rows,
       coalesce(sum(n) - count(*), 0)::BIGINT AS duplicate_rows, count(*) FILTER (WHERE n > 1) AS duplicated_groups
FROM (SELECT count(*) AS n FROM zip_points GROUP BY geolocation_zip_code_prefix, geolocation_lat, geolocation_lng, geolocation_city, geolocation_state)
UNION ALL
SELECT 'category_names' AS table_name, coalesce(sum(n), 0)::BIGINT AS rows, count(*) AS distinct_rows,
       coalesce(sum(n) - count(*), 0)::BIGINT AS duplicate_rows, count(*) FILTER (WHERE n > 1) AS duplicated_groups
FROM (SELECT count(*) AS n FROM category_names GROUP BY product_category_name, product_category_name_english)
