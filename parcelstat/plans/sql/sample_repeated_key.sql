-- Every row of the smallest review id that occurs on several rows.
SELECT * FROM order_reviews
WHERE review_id = (SELECT min(review_id) FROM (
  SELECT review_id FROM order_reviews WHERE review_id IS NOT NULL GROUP BY review_id HAVING count(*) > 1))
