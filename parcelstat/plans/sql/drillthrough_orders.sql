-- Late delivered orders whose lines all belong to the seller with most lines.
WITH top AS (
  SELECT seller_id FROM order_lines GROUP BY seller_id ORDER BY count(*) DESC, seller_id LIMIT 1
), s AS (
  SELECT order_id, max(shipping_limit_date) AS deadline FROM order_lines
  GROUP BY order_id HAVING count(DISTINCT seller_id) = 1 AND min(seller_id) = (SELECT seller_id FROM top)
), r AS (
  SELECT order_id, review_score,
         row_number() OVER (PARTITION BY order_id ORDER BY review_creation_date DESC,
                            review_answer_timestamp DESC, review_id DESC) AS rn
  FROM order_reviews
)
SELECT o.order_id, o.order_purchase_timestamp AS purchase_date, o.order_delivered_carrier_date AS carrier_handoff_date,
       o.order_delivered_customer_date AS delivered_date, o.order_estimated_delivery_date AS estimated_date,
       date_diff('day', o.order_estimated_delivery_date::DATE, o.order_delivered_customer_date::DATE) AS delivery_variance,
       coalesce(o.order_delivered_carrier_date > s.deadline, false) AS seller_late, r.review_score
FROM shop_orders o JOIN s ON s.order_id = o.order_id
LEFT JOIN r ON r.order_id = o.order_id AND r.rn = 1
WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
  AND o.order_delivered_customer_date::DATE > o.order_estimated_delivery_date::DATE
