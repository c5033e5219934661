-- Ten days with most purchases and ten with most deliveries.
WITH d AS (
  SELECT 'purchase' AS kind, order_purchase_timestamp::DATE AS day FROM shop_orders
  UNION ALL SELECT 'delivery', order_delivered_customer_date::DATE FROM shop_orders
), c AS (SELECT kind, day, count(*) AS orders FROM d WHERE day IS NOT NULL GROUP BY kind, day),
r AS (SELECT *, row_number() OVER (PARTITION BY kind ORDER BY orders DESC, day) AS rk FROM c)
SELECT kind, CAST(rk AS INTEGER) AS rank, day, orders FROM r WHERE rk <= 10
