-- Lateness and freight by distance between the seller's and the customer's zip prefix.
WITH z AS (
  SELECT geolocation_zip_code_prefix AS prefix, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng
  FROM (SELECT DISTINCT * FROM zip_points) WHERE geolocation_lat BETWEEN -33.8 AND 5.3 AND geolocation_lng BETWEEN -73.99 AND -34.8
  GROUP BY 1
), l AS (
  SELECT order_id, min(seller_id) AS seller_id, sum(freight_value)::DOUBLE AS freight
  FROM order_lines GROUP BY order_id HAVING count(DISTINCT seller_id) = 1
), d AS (
  SELECT coalesce(order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE, false) AS late, l.freight, date_diff('microsecond', order_purchase_timestamp, order_delivered_customer_date) / 86400e6 AS days,
         CASE WHEN a.lat + b.lat IS NOT NULL THEN 6371 * acos(least(1, greatest(-1, sin(radians(a.lat)) * sin(radians(b.lat)) + cos(radians(a.lat)) * cos(radians(b.lat)) * cos(radians(a.lng - b.lng))))) END AS km
  FROM shop_orders o JOIN l ON l.order_id = o.order_id
  LEFT JOIN shop_customers c ON c.customer_id = o.customer_id LEFT JOIN sellers s ON s.seller_id = l.seller_id
  LEFT JOIN z a ON a.prefix = c.customer_zip_code_prefix LEFT JOIN z b ON b.prefix = s.seller_zip_code_prefix
  WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
), b AS (
  SELECT *, CASE WHEN km IS NULL THEN 6 WHEN km <= 100 THEN 1 WHEN km <= 500 THEN 2 WHEN km <= 1000 THEN 3 WHEN km <= 2000 THEN 4 ELSE 5 END::INTEGER AS band_order FROM d
), m AS (
  SELECT *, quantile_cont(freight, 0.5) OVER (PARTITION BY band_order) AS median FROM b
)
SELECT ['0-100 km', '100-500 km', '500-1000 km', '1000-2000 km', 'over 2000 km', 'unknown'][band_order] AS distance_band, band_order, count(*) AS orders,
       avg(late::INTEGER) AS late_rate, quantile_cont(days, 0.5) AS median_delivery_days, any_value(median) AS median_freight,
       avg(late::INTEGER) FILTER (freight <= median) AS late_rate_low_freight, avg(late::INTEGER) FILTER (freight > median) AS late_rate_high_freight
FROM m GROUP BY band_order
