-- Sellers with at least 50 single-seller orders (any status, handoff set) and their late-handoff record.
WITH s AS (
  SELECT order_id, min(seller_id) AS seller_id, max(shipping_limit_date) AS deadline
  FROM order_lines GROUP BY order_id HAVING count(DISTINCT seller_id) = 1
), b AS (
  SELECT s.seller_id, o.order_delivered_carrier_date > s.deadline AS seller_late,
         strftime(o.order_purchase_timestamp, '%Y-%m') IN ('2018-02', '2018-03') AS spike
  FROM shop_orders o JOIN s ON s.order_id = o.order_id
  WHERE o.order_delivered_carrier_date IS NOT NULL
)
SELECT seller_id, count(*) AS orders, count(*) FILTER (WHERE seller_late) AS late_handoffs,
       count(*) FILTER (WHERE seller_late) / count(*)::DOUBLE AS late_rate,
       avg(CASE WHEN NOT spike THEN (CASE WHEN seller_late THEN 1.0 ELSE 0.0 END) END) AS late_rate_outside_spike
FROM b GROUP BY seller_id HAVING count(*) >= 50
