-- Ten delivered orders that took longest from purchase to delivery.
WITH d AS (
  SELECT order_id, order_purchase_timestamp AS purchase, order_delivered_customer_date AS delivered,
         order_estimated_delivery_date AS estimated,
         date_diff('microsecond', order_purchase_timestamp, order_delivered_customer_date) / 86400000000.0 AS days
  FROM shop_orders WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
), r AS (SELECT *, row_number() OVER (ORDER BY days DESC, order_id) AS rk FROM d)
SELECT CAST(rk AS INTEGER) AS rank, order_id, purchase, delivered, estimated, days,
       delivered::DATE = DATE '2017-09-19' AS delivered_on_bulk_day
FROM r WHERE rk <= 10
