-- Freight-cost quintiles within customer state 'SP' (delivered orders with lines).
WITH s AS (
  SELECT order_id, sum(freight_value)::DOUBLE AS freight_cost FROM order_lines GROUP BY order_id
), d AS (
  SELECT s.freight_cost AS value,
         o.order_delivered_customer_date::DATE > o.order_estimated_delivery_date::DATE AS is_late
  FROM shop_orders o JOIN s ON s.order_id = o.order_id
  JOIN shop_customers c ON c.customer_id = o.customer_id
  WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
    AND c.customer_state = 'SP'
), e AS (SELECT quantile_cont(value, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]) AS q FROM d),
g AS (
  SELECT d.is_late,
         CASE WHEN d.value <= e.q[2] THEN '1 lowest' WHEN d.value <= e.q[3] THEN '2'
              WHEN d.value <= e.q[4] THEN '3' WHEN d.value <= e.q[5] THEN '4' ELSE '5 highest' END AS grp
  FROM d, e
)
SELECT grp AS "group", count(*) AS orders,
       count(*) FILTER (WHERE is_late) / count(*)::DOUBLE AS late_rate,
       100.0 * count(*) FILTER (WHERE is_late) / count(*)::DOUBLE AS late_rate_pct
FROM g GROUP BY grp
