-- Latest-review scores per band of (delivery day - promised day), right-closed bands.
WITH r AS (
  SELECT order_id, review_score,
         row_number() OVER (PARTITION BY order_id ORDER BY review_creation_date DESC,
                            review_answer_timestamp DESC, review_id DESC) AS rn
  FROM order_reviews
), d AS (
  SELECT r.review_score,
         date_diff('day', o.order_estimated_delivery_date::DATE, o.order_delivered_customer_date::DATE) AS v
  FROM shop_orders o JOIN r ON r.order_id = o.order_id AND r.rn = 1
  WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
), b AS (
  SELECT review_score,
    CASE WHEN v > -10000 AND v <= -1 THEN 'Early' WHEN v > -1 AND v <= 0 THEN 'On the day'
         WHEN v > 0 AND v <= 3 THEN '1-3 days late' WHEN v > 3 AND v <= 7 THEN '4-7 days late'
         WHEN v > 7 AND v <= 14 THEN '8-14 days late' WHEN v > 14 AND v <= 10000 THEN '15+ days late' END AS lateness_group,
    CASE WHEN v > -10000 AND v <= -1 THEN 1 WHEN v > -1 AND v <= 0 THEN 2
         WHEN v > 0 AND v <= 3 THEN 3 WHEN v > 3 AND v <= 7 THEN 4
         WHEN v > 7 AND v <= 14 THEN 5 WHEN v > 14 AND v <= 10000 THEN 6 END AS band_order
  FROM d
)
SELECT lateness_group, CAST(band_order AS INTEGER) AS band_order, count(*) AS orders,
       avg(review_score) AS avg_score,
       avg(CASE WHEN review_score = 1 THEN 1.0 ELSE 0.0 END) AS one_star_rate,
       100.0 * avg(CASE WHEN review_score = 1 THEN 1.0 ELSE 0.0 END) AS one_star_pct
FROM b WHERE lateness_group IS NOT NULL GROUP BY lateness_group, band_order
