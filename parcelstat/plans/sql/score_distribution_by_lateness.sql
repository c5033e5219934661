-- Latest-review score distribution of late and on-time delivered orders.
WITH r AS (
  SELECT order_id, review_score,
         row_number() OVER (PARTITION BY order_id ORDER BY review_creation_date DESC,
                            review_answer_timestamp DESC, review_id DESC) AS rn
  FROM order_reviews
), d AS (
  SELECT CASE WHEN o.order_delivered_customer_date::DATE > o.order_estimated_delivery_date::DATE
              THEN 'Late' ELSE 'On time' END AS grp, r.review_score
  FROM shop_orders o JOIN r ON r.order_id = o.order_id AND r.rn = 1
  WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
), g AS (SELECT grp, review_score, count(*) AS orders FROM d GROUP BY grp, review_score)
SELECT grp AS "group", review_score, orders, 100.0 * orders / sum(orders) OVER (PARTITION BY grp) AS pct FROM g
