-- Orders whose status contradicts their delivery or handoff date.
SELECT count(*) FILTER (WHERE order_status = 'delivered' AND order_delivered_customer_date IS NULL) AS delivered_without_date,
       count(*) FILTER (WHERE order_delivered_customer_date IS NOT NULL AND order_status IS DISTINCT FROM 'delivered') AS dated_not_delivered,
       count(*) FILTER (WHERE order_status = 'delivered' AND order_delivered_carrier_date IS NULL) AS delivered_without_handoff,
       count(*) FILTER (WHERE order_status = 'canceled' AND order_delivered_carrier_date IS NOT NULL) AS canceled_with_handoff
FROM shop_orders
