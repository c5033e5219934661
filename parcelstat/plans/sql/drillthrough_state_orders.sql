-- Every delivered order of the customer state with most late orders.
WITH d AS (
  SELECT o.*, c.customer_state, order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE AS is_late
  FROM shop_orders o JOIN shop_customers c ON c.customer_id = o.customer_id
  WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL AND customer_state IS NOT NULL
), top AS (
  SELECT customer_state FROM d WHERE is_late GROUP BY customer_state ORDER BY count(*) DESC, customer_state LIMIT 1
), s AS (
  SELECT order_id, min(seller_id) AS seller_id FROM order_lines GROUP BY order_id HAVING count(DISTINCT seller_id) = 1
), r AS (
  SELECT order_id, review_score,
         row_number() OVER (PARTITION BY order_id ORDER BY review_creation_date DESC,
                            review_answer_timestamp DESC, review_id DESC) AS rn
  FROM order_reviews
)
SELECT d.order_id, d.customer_state, s.seller_id, d.order_purchase_timestamp AS purchase_date, d.order_delivered_carrier_date AS carrier_handoff_date,
       d.order_delivered_customer_date AS delivered_date, d.order_estimated_delivery_date AS estimated_date,
       date_diff('day', d.order_estimated_delivery_date::DATE, d.order_delivered_customer_date::DATE) AS delivery_variance,
       coalesce(d.is_late, false) AS is_late, r.review_score
FROM d JOIN top ON top.customer_state = d.customer_state
LEFT JOIN s ON s.order_id = d.order_id
LEFT JOIN r ON r.order_id = d.order_id AND r.rn = 1
