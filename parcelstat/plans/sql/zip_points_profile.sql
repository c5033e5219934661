-- Geolocation points: repeats, points per prefix and points outside the plausible area.
WITH p AS (SELECT geolocation_zip_code_prefix AS k, count(*) AS n FROM zip_points GROUP BY 1)
SELECT (SELECT count(*) FROM zip_points) AS rows,
       (SELECT count(*) FROM zip_points) - (SELECT count(*) FROM (SELECT DISTINCT * FROM zip_points)) AS exact_duplicate_rows,
       (SELECT count(k) FROM p) AS prefixes, (SELECT max(n) FROM p) AS max_points_per_prefix,
       (SELECT k FROM p ORDER BY n DESC, k LIMIT 1) AS top_prefix,
       (SELECT max(n) FROM p) AS top_prefix_rows,
       (SELECT count(DISTINCT geolocation_state) FROM zip_points) AS states,
       (SELECT count(*) FROM zip_points WHERE geolocation_lat > 5.3 OR geolocation_lat < -33.8
          OR geolocation_lng > -34.8 OR geolocation_lng < -73.99) AS outside_box
