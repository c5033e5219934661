-- Three states with the highest and three with the lowest median freight cost per delivered order.
WITH s AS (
  SELECT order_id, sum(freight_value)::DOUBLE AS freight_cost FROM order_lines GROUP BY order_id
), p AS (
  SELECT c.customer_state, quantile_cont(s.freight_cost, 0.5) AS median_freight, count(*) AS orders
  FROM shop_orders o JOIN s ON s.order_id = o.order_id
  JOIN shop_customers c ON c.customer_id = o.customer_id
  WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
    AND c.customer_state IS NOT NULL
  GROUP BY c.customer_state
), r AS (
  SELECT *, row_number() OVER (ORDER BY median_freight DESC, customer_state) AS rk,
         count(*) OVER () AS n FROM p
)
SELECT 'highest' AS side, customer_state, median_freight, orders FROM r WHERE rk <= 3
UNION ALL
SELECT 'lowest', customer_state, median_freight, orders FROM r WHERE rk > n - 3
