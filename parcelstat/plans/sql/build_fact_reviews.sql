-- Every review with the latest-review flag per order.
SELECT review_id, order_id, review_score, review_comment_title, review_comment_message,
       review_creation_date, review_answer_timestamp,
       row_number() OVER (PARTITION BY order_id ORDER BY review_creation_date DESC,
                          review_answer_timestamp DESC, review_id DESC) = 1 AS is_latest_for_order
FROM order_reviews
