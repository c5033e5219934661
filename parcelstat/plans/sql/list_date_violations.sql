-- Orders delivered before the carrier picked them up.
SELECT order_id, order_status, order_purchase_timestamp AS purchase, order_delivered_carrier_date AS carrier,
       order_delivered_customer_date AS delivered, order_estimated_delivery_date AS estimated,
       date_diff('microsecond', order_delivered_customer_date, order_delivered_carrier_date) / 86400000000.0 AS days_carrier_after_delivery
FROM shop_orders WHERE order_delivered_carrier_date > order_delivered_customer_date
