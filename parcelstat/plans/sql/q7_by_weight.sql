-- Late rate and median delivery days per order weight band (right-closed bands).
WITH l AS (
  SELECT ol.order_id, CASE WHEN p.product_weight_g = 0 THEN NULL ELSE p.product_weight_g END AS w
  FROM order_lines ol LEFT JOIN products p ON p.product_id = ol.product_id
), s AS (
  SELECT order_id, CASE WHEN count(w) = count(*) THEN sum(w) / 1000.0 END AS kg
  FROM l GROUP BY order_id
), d AS (
  SELECT s.kg,
         o.order_delivered_customer_date::DATE > o.order_estimated_delivery_date::DATE AS is_late,
         date_diff('microsecond', o.order_purchase_timestamp, o.order_delivered_customer_date) / 86400000000.0 AS total_days
  FROM shop_orders o JOIN s ON s.order_id = o.order_id
  WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL AND s.kg IS NOT NULL
), b AS (
  SELECT *,
    CASE WHEN kg > 0 AND kg <= 0.5 THEN '<0.5 kg' WHEN kg > 0.5 AND kg <= 1 THEN '0.5-1 kg'
         WHEN kg > 1 AND kg <= 2 THEN '1-2 kg' WHEN kg > 2 AND kg <= 5 THEN '2-5 kg'
         WHEN kg > 5 AND kg <= 10 THEN '5-10 kg' WHEN kg > 10 AND kg <= 20 THEN '10-20 kg'
         WHEN kg > 20 AND kg <= 1000 THEN '20+ kg' END AS weight_band,
    CASE WHEN kg > 0 AND kg <= 0.5 THEN 1 WHEN kg > 0.5 AND kg <= 1 THEN 2
         WHEN kg > 1 AND kg <= 2 THEN 3 WHEN kg > 2 AND kg <= 5 THEN 4
         WHEN kg > 5 AND kg <= 10 THEN 5 WHEN kg > 10 AND kg <= 20 THEN 6
         WHEN kg > 20 AND kg <= 1000 THEN 7 END AS band_order
  FROM d
)
SELECT weight_band, CAST(band_order AS INTEGER) AS band_order, count(*) AS orders,
       count(*) FILTER (WHERE is_late) / count(*)::DOUBLE AS late_rate,
       quantile_cont(total_days, 0.5) AS median_delivery_days,
       100.0 * count(*) FILTER (WHERE is_late) / count(*)::DOUBLE AS late_rate_pct
FROM b WHERE weight_band IS NOT NULL GROUP BY weight_band, band_order
