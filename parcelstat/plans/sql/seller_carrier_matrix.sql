-- Late handoff versus late delivery for single-seller delivered orders with a handoff.
WITH s AS (
  SELECT order_id, max(shipping_limit_date) AS deadline FROM order_lines
  GROUP BY order_id HAVING count(DISTINCT seller_id) = 1
), b AS (
  SELECT o.order_delivered_carrier_date > s.deadline AS seller_late,
         o.order_delivered_customer_date::DATE > o.order_estimated_delivery_date::DATE AS late
  FROM shop_orders o JOIN s ON s.order_id = o.order_id
  WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
    AND o.order_delivered_carrier_date IS NOT NULL
), g AS (SELECT seller_late, count(*) AS orders, count(*) FILTER (WHERE late) AS late_orders FROM b GROUP BY seller_late)
SELECT seller_late, orders, late_orders, late_orders / orders::DOUBLE AS late_rate,
       100.0 * late_orders / nullif(sum(late_orders) OVER (), 0) AS share_of_late_pct
FROM g
