-- Late rate by single category of delivered orders with lines, categories with at least 500 orders.
WITH l AS (
  SELECT ol.order_id,
         coalesce(cn.product_category_name_english, p.product_category_name, 'unknown') AS cat,
         CASE WHEN p.product_weight_g = 0 THEN NULL ELSE p.product_weight_g END AS w
  FROM order_lines ol
  LEFT JOIN products p ON p.product_id = ol.product_id
  LEFT JOIN category_names cn ON cn.product_category_name = p.product_category_name
), s AS (
  SELECT order_id, CASE WHEN min(cat) = max(cat) THEN min(cat) END AS category,
         CASE WHEN count(w) = count(*) THEN sum(w) / 1000.0 END AS weight_kg
  FROM l GROUP BY order_id
), d AS (
  SELECT s.category, s.weight_kg,
         o.order_delivered_customer_date::DATE > o.order_estimated_delivery_date::DATE AS is_late
  FROM shop_orders o JOIN s ON s.order_id = o.order_id
  WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
)
SELECT category, count(*) AS orders, count(*) FILTER (WHERE is_late) AS late_orders,
       count(*) FILTER (WHERE is_late) / count(*)::DOUBLE AS late_rate,
       quantile_cont(weight_kg, 0.5) AS median_weight_kg,
       100.0 * count(*) FILTER (WHERE is_late) / count(*)::DOUBLE AS late_rate_pct
FROM d WHERE category IS NOT NULL GROUP BY category HAVING count(*) >= 500
