-- Numeric profile of money, count and size columns.
SELECT 'order_lines' AS table_name, 'price' AS column_name, count(*) FILTER (WHERE price IS NULL) AS blank,
       count(*) FILTER (WHERE price::DOUBLE = 0) AS zeros, count(*) FILTER (WHERE price::DOUBLE < 0) AS negatives, min(price::DOUBLE) AS min,
       quantile_cont(price::DOUBLE, 0.5) AS median, quantile_cont(price::DOUBLE, 0.99) AS p99, max(price::DOUBLE) AS max FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'freight_value' AS column_name, count(*) FILTER (WHERE freight_value IS NULL) AS blank,
       count(*) FILTER (WHERE freight_value::DOUBLE = 0) AS zeros, count(*) FILTER (WHERE freight_value::DOUBLE < 0) AS negatives, min(freight_value::DOUBLE) AS min,
       quantile_cont(freight_value::DOUBLE, 0.5) AS median, quantile_cont(freight_value::DOUBLE, 0.99) AS p99, max(freight_value::DOUBLE) AS max FROM order_lines
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_value' AS column_name, count(*) FILTER (WHERE payment_value IS NULL) AS blank,
       count(*) FILTER (WHERE payment_value::DOUBLE = 0) AS zeros, count(*) FILTER (WHERE payment_value::DOUBLE < 0) AS negatives, min(payment_value::DOUBLE) AS min,
       quantile_cont(payment_value::DOUBLE, 0.5) AS median, quantile_cont(payment_value::DOUBLE, 0.99) AS p99, max(payment_value::DOUBLE) AS max FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_installments' AS column_name, count(*) FILTER (WHERE payment_installments IS NULL) AS blank,
       count(*) FILTER (WHERE payment_installments::DOUBLE = 0) AS zeros, count(*) FILTER (WHERE payment_installments::DOUBLE < 0) AS negatives, min(payment_installments::DOUBLE) AS min,
       quantile_cont(payment_installments::DOUBLE, 0.5) AS median, quantile_cont(payment_installments::DOUBLE, 0.99) AS p99, max(payment_installments::DOUBLE) AS max FROM order_payments
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_score' AS column_name, count(*) FILTER (WHERE review_score IS NULL) AS blank,
       count(*) FILTER (WHERE review_score::DOUBLE = 0) AS zeros, count(*) FILTER (WHERE review_score::DOUBLE < 0) AS negatives, min(review_score::DOUBLE) AS min,
       quantile_cont(review_score::DOUBLE, 0.5) AS median, quantile_cont(review_score::DOUBLE, 0.99) AS p99, max(review_score::DOUBLE) AS max FROM order_reviews
UNION ALL
SELECT 'products' AS table_name, 'product_weight_g' AS column_name, count(*) FILTER (WHERE product_weight_g IS NULL) AS blank,
       count(*) FILTER (WHERE product_weight_g::DOUBLE = 0) AS zeros, count(*) FILTER (WHERE product_weight_g::DOUBLE < 0) AS negatives, min(product_weight_g::DOUBLE) AS min,
       quantile_cont(product_weight_g::DOUBLE, 0.5) AS median, quantile_cont(product_weight_g::DOUBLE, 0.99) AS p99, max(product_weight_g::DOUBLE) AS max FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_length_cm' AS column_name, count(*) FILTER (WHERE product_length_cm IS NULL) AS blank,
       count(*) FILTER (WHERE product_length_cm::DOUBLE = 0) AS zeros, count(*) FILTER (WHERE product_length_cm::DOUBLE < 0) AS negatives, min(product_length_cm::DOUBLE) AS min,
       quantile_cont(product_length_cm::DOUBLE, 0.5) AS median, quantile_cont(product_length_cm::DOUBLE, 0.99) AS p99, max(product_length_cm::DOUBLE) AS max FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_height_cm' AS column_name, count(*) FILTER (WHERE product_height_cm IS NULL) AS blank,
       count(*) FILTER (WHERE product_height_cm::DOUBLE = 0) AS zeros, count(*) FILTER (WHERE product_height_cm::DOUBLE < 0) AS negatives, min(product_height_cm::DOUBLE) AS min,
       quantile_cont(product_height_cm::DOUBLE, 0.5) AS median, quantile_cont(product_height_cm::DOUBLE, 0.99) AS p99, max(product_height_cm::DOUBLE) AS max FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_width_cm' AS column_name, count(*) FILTER (WHERE product_width_cm IS NULL) AS blank,
       count(*) FILTER (WHERE product_width_cm::DOUBLE = 0) AS zeros, count(*) FILTER (WHERE product_width_cm::DOUBLE < 0) AS negatives, min(product_width_cm::DOUBLE) AS min,
       quantile_cont(product_width_cm::DOUBLE, 0.5) AS median, quantile_cont(product_width_cm::DOUBLE, 0.99) AS p99, max(product_width_cm::DOUBLE) AS max FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_photos_qty' AS column_name, count(*) FILTER (WHERE product_photos_qty IS NULL) AS blank,
       count(*) FILTER (WHERE product_photos_qty::DOUBLE = 0) AS zeros, count(*) FILTER (WHERE product_photos_qty::DOUBLE < 0) AS negatives, min(product_photos_qty::DOUBLE) AS min,
       quantile_cont(product_photos_qty::DOUBLE, 0.5) AS median, quantile_cont(product_photos_qty::DOUBLE, 0.99) AS p99, max(product_photos_qty::DOUBLE) AS max FROM products
