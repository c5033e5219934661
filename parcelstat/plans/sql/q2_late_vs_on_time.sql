-- Latest-review scores of late versus on-time delivered orders.
WITH r AS (
  SELECT order_id, review_score,
         row_number() OVER (PARTITION BY order_id ORDER BY review_creation_date DESC,
                            review_answer_timestamp DESC, review_id DESC) AS rn
  FROM order_reviews
), d AS (
  SELECT o.order_id,
         CASE WHEN o.order_delivered_customer_date::DATE > o.order_estimated_delivery_date::DATE
              THEN 'Late' ELSE 'On time' END AS grp,
         r.review_score
  FROM shop_orders o JOIN r ON r.order_id = o.order_id AND r.rn = 1
  WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
)
SELECT grp AS "group", count(*) AS orders, avg(review_score) AS avg_score,
       avg(CASE WHEN review_score = 1 THEN 1.0 ELSE 0.0 END) AS one_star_rate,
       100.0 * avg(CASE WHEN review_score = 1 THEN 1.0 ELSE 0.0 END) AS one_star_pct
FROM d GROUP BY grp
