-- How many orders have exactly n items, sellers, reviews and payments.
WITH l AS (SELECT order_id, count(*) AS items, count(DISTINCT seller_id) AS sellers FROM order_lines GROUP BY order_id),
u AS (
  SELECT 'items' AS measure, items AS n FROM l
  UNION ALL SELECT 'sellers', sellers FROM l
  UNION ALL SELECT 'reviews', count(*) FROM order_reviews GROUP BY order_id
  UNION ALL SELECT 'payments', count(*) FROM order_payments GROUP BY order_id
)
SELECT measure, n, count(*) AS orders FROM u GROUP BY measure, n
