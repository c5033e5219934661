-- Main delivery and review measures per customer state.
WITH r AS (
  SELECT order_id, review_score,
         row_number() OVER (PARTITION BY order_id ORDER BY review_creation_date DESC,
                            review_answer_timestamp DESC, review_id DESC) AS rn
  FROM order_reviews
), d AS (
  SELECT c.customer_state,
         o.order_delivered_customer_date::DATE > o.order_estimated_delivery_date::DATE AS late,
         date_diff('microsecond', o.order_purchase_timestamp, o.order_delivered_customer_date) / 86400000000.0 AS days,
         r.review_score
  FROM shop_orders o JOIN shop_customers c ON c.customer_id = o.customer_id
  LEFT JOIN r ON r.order_id = o.order_id AND r.rn = 1
  WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL AND c.customer_state IS NOT NULL
)
SELECT customer_state, count(*) AS delivered_orders, count(*) FILTER (WHERE late) AS late_orders,
       100.0 * count(*) FILTER (WHERE late) / count(*) AS late_rate_pct,
       quantile_cont(days, 0.5) AS median_delivery_days, avg(days) AS avg_delivery_days,
       count(review_score) AS reviewed_orders, avg(review_score) AS avg_score,
       100.0 * count(*) FILTER (WHERE review_score = 1) / nullif(count(review_score), 0) AS one_star_pct
FROM d GROUP BY customer_state
