-- Rows, negatives, min, median and max of each order duration in fractional days.
SELECT 'approval' AS duration, count(date_diff('microsecond', order_purchase_timestamp, order_approved_at) / 86400000000.0) AS rows, count(*) FILTER (WHERE date_diff('microsecond', order_purchase_timestamp, order_approved_at) / 86400000000.0 < 0) AS negatives,
       min(date_diff('microsecond', order_purchase_timestamp, order_approved_at) / 86400000000.0) AS min, quantile_cont(date_diff('microsecond', order_purchase_timestamp, order_approved_at) / 86400000000.0, 0.5) AS median, max(date_diff('microsecond', order_purchase_timestamp, order_approved_at) / 86400000000.0) AS max FROM shop_orders
UNION ALL
SELECT 'fulfillment' AS duration, count(date_diff('microsecond', order_approved_at, order_delivered_carrier_date) / 86400000000.0) AS rows, count(*) FILTER (WHERE date_diff('microsecond', order_approved_at, order_delivered_carrier_date) / 86400000000.0 < 0) AS negatives,
       min(date_diff('microsecond', order_approved_at, order_delivered_carrier_date) / 86400000000.0) AS min, quantile_cont(date_diff('microsecond', order_approved_at, order_delivered_carrier_date) / 86400000000.0, 0.5) AS median, max(date_diff('microsecond', order_approved_at, order_delivered_carrier_date) / 86400000000.0) AS max FROM shop_orders
UNION ALL
SELECT 'transit' AS duration, count(date_diff('microsecond', order_delivered_carrier_date, order_delivered_customer_date) / 86400000000.0) AS rows, count(*) FILTER (WHERE date_diff('microsecond', order_delivered_carrier_date, order_delivered_customer_date) / 86400000000.0 < 0) AS negatives,
       min(date_diff('microsecond', order_delivered_carrier_date, order_delivered_customer_date) / 86400000000.0) AS min, quantile_cont(date_diff('microsecond', order_delivered_carrier_date, order_delivered_customer_date) / 86400000000.0, 0.5) AS median, max(date_diff('microsecond', order_delivered_carrier_date, order_delivered_customer_date) / 86400000000.0) AS max FROM shop_orders
UNION ALL
SELECT 'total' AS duration, count(date_diff('microsecond', order_purchase_timestamp, order_delivered_customer_date) / 86400000000.0) AS rows, count(*) FILTER (WHERE date_diff('microsecond', order_purchase_timestamp, order_delivered_customer_date) / 86400000000.0 < 0) AS negatives,
       min(date_diff('microsecond', order_purchase_timestamp, order_delivered_customer_date) / 86400000000.0) AS min, quantile_cont(date_diff('microsecond', order_purchase_timestamp, order_delivered_customer_date) / 86400000000.0, 0.5) AS median, max(date_diff('microsecond', order_purchase_timestamp, order_delivered_customer_date) / 86400000000.0) AS max FROM shop_orders
UNION ALL
SELECT 'promise' AS duration, count(date_diff('microsecond', order_purchase_timestamp, order_estimated_delivery_date) / 86400000000.0) AS rows, count(*) FILTER (WHERE date_diff('microsecond', order_purchase_timestamp, order_estimated_delivery_date) / 86400000000.0 < 0) AS negatives,
       min(date_diff('microsecond', order_purchase_timestamp, order_estimated_delivery_date) / 86400000000.0) AS min, quantile_cont(date_diff('microsecond', order_purchase_timestamp, order_estimated_delivery_date) / 86400000000.0, 0.5) AS median, max(date_diff('microsecond', order_purchase_timestamp, order_estimated_delivery_date) / 86400000000.0) AS max FROM shop_orders
