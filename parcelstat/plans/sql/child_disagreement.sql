-- Orders with several reviews, disagreeing scores, and ties on the latest creation date.
WITH r AS (
  SELECT order_id, review_score, review_creation_date,
         row_number() OVER (PARTITION BY order_id ORDER BY review_creation_date DESC) AS rn
  FROM order_reviews
), p AS (
  SELECT order_id, count(*) AS n, count(DISTINCT review_score) AS scores,
         max(review_creation_date) FILTER (WHERE rn = 1) AS d1, max(review_creation_date) FILTER (WHERE rn = 2) AS d2
  FROM r GROUP BY order_id
)
SELECT count(*) AS orders_with_reviews, count(*) FILTER (WHERE n > 1) AS multi_review_orders,
       count(*) FILTER (WHERE scores > 1) AS disagreeing_orders,
       count(*) FILTER (WHERE n > 1 AND d1 = d2) AS same_day_ties
FROM p
