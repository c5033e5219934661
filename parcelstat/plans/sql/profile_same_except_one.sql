-- Reviews whose id repeats: rows identical in every column except the order.
WITH rep AS (SELECT review_id FROM order_reviews GROUP BY review_id HAVING count(*) > 1),
g AS (
  SELECT count(*) AS n FROM order_reviews WHERE review_id IN (SELECT review_id FROM rep)
  GROUP BY review_id, review_score, review_comment_title, review_comment_message, review_creation_date, review_answer_timestamp
)
SELECT coalesce(sum(n), 0)::BIGINT AS repeated_key_rows,
       coalesce(sum(n) FILTER (WHERE n >= 2), 0)::BIGINT AS same_except_order_rows,
       count(*) FILTER (WHERE n >= 2) AS same_except_order_groups,
       (coalesce(sum(n), 0) - coalesce(sum(n) FILTER (WHERE n >= 2), 0))::BIGINT AS differing_key_rows
FROM g
