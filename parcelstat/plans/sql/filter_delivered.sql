-- Orders before and after the delivered base-set filter, and orders removed.
SELECT 'status delivered with a delivery date' AS filter, count(*) AS rows_before,
       count(*) FILTER (WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL) AS rows_after,
       count(*) - count(*) FILTER (WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL) AS rows_removed
FROM shop_orders
