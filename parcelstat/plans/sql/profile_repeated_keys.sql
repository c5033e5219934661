-- Repeated review ids and zip prefixes.
WITH r AS (SELECT review_id AS k, count(*) AS n FROM order_reviews GROUP BY 1 HAVING count(*) > 1),
z AS (SELECT geolocation_zip_code_prefix AS k, count(*) AS n FROM zip_points GROUP BY 1 HAVING count(*) > 1)
SELECT 'order_reviews' AS table_name, 'review_id' AS key_columns, coalesce(sum(n), 0)::BIGINT AS rows_with_repeated_key,
       count(*) AS repeated_keys, coalesce(max(n), 0)::BIGINT AS max_rows_per_key, min(k) AS sample_key FROM r
UNION ALL
SELECT 'zip_points', 'geolocation_zip_code_prefix', coalesce(sum(n), 0)::BIGINT, count(*), coalesce(max(n), 0)::BIGINT, min(k) FROM z
