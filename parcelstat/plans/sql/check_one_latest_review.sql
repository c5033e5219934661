-- Exactly one latest review per reviewed order.
WITH f AS (
  SELECT order_id, row_number() OVER (PARTITION BY order_id ORDER BY review_creation_date DESC,
                                      review_answer_timestamp DESC, review_id DESC) = 1 AS latest
  FROM order_reviews
), p AS (SELECT order_id, count(*) FILTER (WHERE latest) AS n FROM f GROUP BY order_id)
SELECT count(*) AS reviewed_orders, coalesce(sum(n), 0)::BIGINT AS flagged_rows,
       count(*) FILTER (WHERE n <> 1) AS bad_orders,
       CASE WHEN count(*) FILTER (WHERE n <> 1) = 0 AND coalesce(sum(n), 0) = count(*) THEN 'PASS' ELSE 'FAIL' END AS result
FROM p
