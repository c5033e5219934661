-- Late rate per quintile of freight cost, order value and freight share (delivered orders with lines).
WITH s AS (
  SELECT order_id, sum(freight_value) AS freight_cost, sum(price) AS order_value
  FROM order_lines GROUP BY order_id
), d AS (
  SELECT o.order_id, s.freight_cost::DOUBLE AS freight_cost, s.order_value::DOUBLE AS order_value,
         s.freight_cost::DOUBLE * 100.0 / nullif(s.order_value::DOUBLE, 0) AS freight_pct,
         o.order_delivered_customer_date::DATE > o.order_estimated_delivery_date::DATE AS is_late
  FROM shop_orders o JOIN s ON s.order_id = o.order_id
  WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
), m AS (
  SELECT 'freight_cost' AS measure, freight_cost AS value, is_late FROM d
  UNION ALL SELECT 'order_value', order_value, is_late FROM d
  UNION ALL SELECT 'freight_pct', freight_pct, is_late FROM d
), v AS (SELECT * FROM m WHERE value IS NOT NULL),
e AS (
  SELECT measure, quantile_cont(value, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]) AS q FROM v GROUP BY measure
), g AS (
  SELECT v.measure, v.value, v.is_late,
         CASE WHEN v.value <= e.q[2] THEN '1 lowest' WHEN v.value <= e.q[3] THEN '2'
              WHEN v.value <= e.q[4] THEN '3' WHEN v.value <= e.q[5] THEN '4' ELSE '5 highest' END AS grp
  FROM v JOIN e USING (measure)
)
SELECT measure, grp AS "group", count(*) AS orders, min(value) AS from_value, max(value) AS to_value,
       count(*) FILTER (WHERE is_late) / count(*)::DOUBLE AS late_rate,
       100.0 * count(*) FILTER (WHERE is_late) / count(*)::DOUBLE AS late_rate_pct
FROM g GROUP BY measure, grp
