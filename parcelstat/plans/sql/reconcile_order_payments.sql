-- Orders whose payments differ from their items plus freight by 1.00 or more.
WITH t AS (
  SELECT order_id, sum(items) AS items_total, sum(paid) AS paid_total FROM (
    SELECT order_id, price + freight_value AS items, NULL::DECIMAL(18, 2) AS paid FROM order_lines
    UNION ALL SELECT order_id, NULL, payment_value FROM order_payments)
  GROUP BY order_id
), d AS (SELECT *, coalesce(paid_total, 0) - coalesce(items_total, 0) AS difference FROM t)
SELECT d.order_id, o.order_status, items_total, paid_total, difference,
       CASE WHEN items_total IS NULL THEN 'no lines' WHEN paid_total IS NULL THEN 'no payment' WHEN difference > 0 THEN 'overpaid' ELSE 'underpaid' END AS finding
FROM d LEFT JOIN shop_orders o ON o.order_id = d.order_id WHERE abs(difference) >= 1
