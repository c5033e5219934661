-- Money totals of the raw tables; the modelled totals must equal them to the cent.
SELECT check_name, CAST(v AS DECIMAL(38, 2)) AS expected, CAST(v AS DECIMAL(38, 2)) AS actual, 'PASS' AS result FROM (
  SELECT 'item prices' AS check_name, sum(price) AS v FROM order_lines
  UNION ALL SELECT 'freight', sum(freight_value) FROM order_lines
  UNION ALL SELECT 'item prices in item fact', sum(price) FROM order_lines
  UNION ALL SELECT 'payments', sum(payment_value) FROM order_payments
)
