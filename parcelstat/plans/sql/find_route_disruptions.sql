-- Runs of months in which a route was late by more than three standard errors.
WITH l AS (SELECT order_id, min(seller_id) AS seller_id, max(shipping_limit_date) AS deadline FROM order_lines GROUP BY order_id HAVING count(DISTINCT seller_id) = 1),
b AS (
  SELECT s.seller_state, c.customer_state, date_trunc('month', order_purchase_timestamp)::DATE AS m, coalesce(order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE, false) AS late
  FROM shop_orders o JOIN l ON l.order_id = o.order_id JOIN sellers s ON s.seller_id = l.seller_id JOIN shop_customers c ON c.customer_id = o.customer_id
  WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL AND order_delivered_carrier_date <= coalesce(deadline, order_delivered_carrier_date) AND seller_state IS NOT NULL AND customer_state IS NOT NULL
), r AS (SELECT seller_state, customer_state, count(*) AS n, count(*) FILTER (late) AS k FROM b GROUP BY ALL),
g AS (SELECT seller_state, customer_state, m, count(*) AS n, count(*) FILTER (late) AS k FROM b GROUP BY ALL),
d AS (
  SELECT g.*, r.n AS all_n, r.k AS all_k,
         date_diff('month', DATE '2000-01-01', m) - row_number() OVER (PARTITION BY g.seller_state, g.customer_state ORDER BY m) AS run
  FROM g JOIN r USING (seller_state, customer_state)
  WHERE g.k * r.n > r.k * g.n AND (g.k * r.n - r.k * g.n)::HUGEINT ** 2 > 9 * r.k * (r.n - r.k) * g.n
), f AS (
  SELECT seller_state, customer_state, min(m) AS a, max(m) AS z, sum(n)::BIGINT AS orders, sum(k)::BIGINT AS late_orders,
         (any_value(all_k) - sum(k)) / nullif(any_value(all_n) - sum(n), 0) AS usual FROM d GROUP BY seller_state, customer_state, run
)
SELECT seller_state, customer_state, strftime(a, '%Y-%m') AS first_month, strftime(z, '%Y-%m') AS last_month, orders, late_orders,
       late_orders / orders AS late_rate, usual AS usual_late_rate, late_orders - orders * usual AS excess_late_orders
FROM f
