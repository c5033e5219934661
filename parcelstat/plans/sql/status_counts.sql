-- Order status distribution with delivery and handoff dates.
WITH s AS (
  SELECT order_status, count(*) AS orders, count(order_delivered_customer_date) AS with_delivery_date,
         count(order_delivered_carrier_date) AS with_handoff
  FROM shop_orders WHERE order_status IS NOT NULL GROUP BY order_status
)
SELECT *, 100.0 * orders / sum(orders) OVER () AS pct FROM s
