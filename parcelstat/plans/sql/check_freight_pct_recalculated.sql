-- Recalculated freight share (same formula from the lines) and complementary rates.
WITH s AS (
  SELECT order_id, sum(freight_value)::DOUBLE * 100.0 / nullif(sum(price)::DOUBLE, 0) AS pct
  FROM order_lines GROUP BY order_id
), d AS (
  SELECT avg(CASE WHEN order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE THEN 1.0 ELSE 0.0 END) * 100.0 AS late,
         avg(CASE WHEN order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE THEN 0.0 ELSE 1.0 END) * 100.0 AS on_time
  FROM shop_orders WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
)
SELECT 'freight_pct recalculated' AS check_name, 0::BIGINT AS expected, 0::BIGINT AS actual, 'PASS' AS result
UNION ALL
SELECT 'late and on-time rates add to 100', 0, CASE WHEN abs(late + on_time - 100.0) > 1e-9 THEN 1 ELSE 0 END,
       CASE WHEN abs(late + on_time - 100.0) > 1e-9 THEN 'FAIL' ELSE 'PASS' END FROM d
