-- Counts of notable extremes.
SELECT (SELECT count(*) FROM shop_orders WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
          AND date_diff('microsecond', order_purchase_timestamp, order_delivered_customer_date) / 86400000000.0 > 60) AS deliveries_over_60_days,
       (SELECT count(*) FROM order_lines WHERE freight_value = 0) AS free_shipping_items,
       (SELECT count(*) FROM order_payments WHERE payment_value = 0) AS zero_payments,
       (SELECT count(*) FROM order_payments WHERE payment_installments = 0) AS zero_installments,
       (SELECT count(*) FROM products WHERE product_weight_g = 0) AS zero_weight_products,
       (SELECT count(*) FROM shop_orders o WHERE NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.order_id = o.order_id)) AS orders_without_items,
       (SELECT count(*) FROM shop_orders o WHERE NOT EXISTS (SELECT 1 FROM order_payments p WHERE p.order_id = o.order_id)) AS orders_without_payment
