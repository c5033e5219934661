-- The order with the largest single payment: paid versus items plus freight.
WITH top AS (
  SELECT order_id, payment_value FROM order_payments
  ORDER BY payment_value DESC, order_id, payment_sequential LIMIT 1
), paid AS (
  SELECT order_id, CAST(sum(payment_value) AS DECIMAL(38, 2)) AS order_paid FROM order_payments
  WHERE order_id IN (SELECT order_id FROM top) GROUP BY order_id
), total AS (
  SELECT order_id, CAST(sum(price + freight_value) AS DECIMAL(38, 2)) AS order_total FROM order_lines
  WHERE order_id IN (SELECT order_id FROM top) GROUP BY order_id
)
SELECT top.order_id, top.payment_value, paid.order_paid, total.order_total,
       CAST(paid.order_paid - total.order_total AS DECIMAL(38, 2)) AS difference,
       CASE WHEN abs(paid.order_paid - total.order_total) < 1.00 THEN 'PASS' ELSE 'FAIL' END AS result
FROM top LEFT JOIN paid USING (order_id) LEFT JOIN total USING (order_id)
