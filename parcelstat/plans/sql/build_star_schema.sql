-- Sizes of the eight written star-schema tables.
WITH b AS (
  SELECT least(min(order_purchase_timestamp::DATE), min(order_approved_at::DATE), min(order_delivered_carrier_date::DATE),
               min(order_delivered_customer_date::DATE), min(order_estimated_delivery_date::DATE)) AS first_day,
         greatest(max(order_purchase_timestamp::DATE), max(order_approved_at::DATE), max(order_delivered_carrier_date::DATE),
                  max(order_delivered_customer_date::DATE), max(order_estimated_delivery_date::DATE)) AS last_day
  FROM shop_orders
)
SELECT 'fact_orders' AS table_name, (SELECT count(*) FROM shop_orders) AS row_count
UNION ALL SELECT 'fact_order_items', (SELECT count(*) FROM order_lines)
UNION ALL SELECT 'fact_payments', (SELECT count(*) FROM order_payments)
UNION ALL SELECT 'fact_reviews', (SELECT count(*) FROM order_reviews)
UNION ALL SELECT 'dim_customer', (SELECT count(*) FROM shop_customers)
UNION ALL SELECT 'dim_seller', (SELECT count(*) FROM sellers)
UNION ALL SELECT 'dim_product', (SELECT count(*) FROM products)
UNION ALL SELECT 'dim_date', (SELECT date_diff('day', first_day, last_day) + 1 FROM b)
