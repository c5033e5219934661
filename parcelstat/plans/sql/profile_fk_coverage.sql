-- Customer and seller zip prefixes with geolocation points.
WITH z AS (SELECT DISTINCT geolocation_zip_code_prefix AS k FROM zip_points)
SELECT 'shop_customers.customer_zip_code_prefix' AS source, count(*) AS rows,
       count(*) FILTER (WHERE customer_zip_code_prefix IN (SELECT k FROM z)) AS matched_rows,
       count(DISTINCT customer_zip_code_prefix) AS distinct_prefixes,
       count(DISTINCT customer_zip_code_prefix) FILTER (WHERE customer_zip_code_prefix IN (SELECT k FROM z)) AS matched_prefixes
FROM shop_customers
UNION ALL
SELECT 'sellers.seller_zip_code_prefix', count(*), count(*) FILTER (WHERE seller_zip_code_prefix IN (SELECT k FROM z)),
       count(DISTINCT seller_zip_code_prefix),
       count(DISTINCT seller_zip_code_prefix) FILTER (WHERE seller_zip_code_prefix IN (SELECT k FROM z))
FROM sellers
