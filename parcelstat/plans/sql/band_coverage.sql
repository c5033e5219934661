-- Coverage of the lateness and weight bands over their bases.
WITH d AS (
  SELECT o.order_id,
         date_diff('day', o.order_estimated_delivery_date::DATE, o.order_delivered_customer_date::DATE) AS v
  FROM shop_orders o WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
), l AS (
  SELECT ol.order_id, CASE WHEN p.product_weight_g = 0 THEN NULL ELSE p.product_weight_g END AS w
  FROM order_lines ol LEFT JOIN products p ON p.product_id = ol.product_id
), k AS (
  SELECT order_id, CASE WHEN count(w) = count(*) THEN sum(w) / 1000.0 END AS kg FROM l GROUP BY order_id
), lb AS (
  SELECT CASE WHEN v > -10000 AND v <= -1 THEN 1 WHEN v > -1 AND v <= 0 THEN 2 WHEN v > 0 AND v <= 3 THEN 3
              WHEN v > 3 AND v <= 7 THEN 4 WHEN v > 7 AND v <= 14 THEN 5 WHEN v > 14 AND v <= 10000 THEN 6 END AS band
  FROM d
), wb AS (
  SELECT CASE WHEN kg > 0 AND kg <= 0.5 THEN 1 WHEN kg > 0.5 AND kg <= 1 THEN 2 WHEN kg > 1 AND kg <= 2 THEN 3
              WHEN kg > 2 AND kg <= 5 THEN 4 WHEN kg > 5 AND kg <= 10 THEN 5 WHEN kg > 10 AND kg <= 20 THEN 6
              WHEN kg > 20 AND kg <= 1000 THEN 7 END AS band
  FROM d JOIN k USING (order_id) WHERE k.kg IS NOT NULL
), s AS (
  SELECT 'lateness' AS band_set, count(*) AS base_orders, count(band) AS banded_orders,
         6 - count(DISTINCT band) AS empty_bands FROM lb
  UNION ALL
  SELECT 'weight', count(*), count(band), 7 - count(DISTINCT band) FROM wb
)
SELECT band_set, base_orders, banded_orders, base_orders - banded_orders AS outside, empty_bands::BIGINT AS empty_bands,
       CASE WHEN base_orders = banded_orders THEN 'PASS' ELSE 'FAIL' END AS result
FROM s
