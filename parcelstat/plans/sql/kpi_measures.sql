-- The dashboard measure set in one row.
WITH r AS (
  SELECT order_id, review_score,
         row_number() OVER (PARTITION BY order_id ORDER BY review_creation_date DESC,
                            review_answer_timestamp DESC, review_id DESC) AS rn
  FROM order_reviews
), d AS (
  SELECT o.order_id,
         o.order_delivered_customer_date::DATE > o.order_estimated_delivery_date::DATE AS late,
         date_diff('microsecond', o.order_purchase_timestamp, o.order_delivered_customer_date) / 86400000000.0 AS days,
         CASE WHEN o.order_delivered_carrier_date IS NOT NULL AND o.order_delivered_carrier_date <= o.order_delivered_customer_date
              THEN date_diff('microsecond', o.order_delivered_carrier_date, o.order_delivered_customer_date) / 86400000000.0 END AS transit,
         date_diff('day', o.order_estimated_delivery_date::DATE, o.order_delivered_customer_date::DATE) AS variance,
         date_diff('microsecond', o.order_approved_at, o.order_delivered_carrier_date) / 86400000000.0 AS fulfil,
         date_diff('day', o.order_purchase_timestamp::DATE, o.order_estimated_delivery_date::DATE) AS promised,
         r.review_score
  FROM shop_orders o LEFT JOIN r ON r.order_id = o.order_id AND r.rn = 1
  WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
), s AS (
  SELECT order_id, max(shipping_limit_date) AS deadline FROM order_lines
  GROUP BY order_id HAVING count(DISTINCT seller_id) = 1
), h AS (
  SELECT count(*) AS handoff_orders, count(*) FILTER (WHERE o.order_delivered_carrier_date > s.deadline) AS late_handoffs
  FROM shop_orders o JOIN s ON s.order_id = o.order_id WHERE o.order_delivered_carrier_date IS NOT NULL
), f AS (
  SELECT 100.0 * sum(freight_value)::DOUBLE / nullif(sum(price)::DOUBLE, 0) AS freight_pct_weighted
  FROM order_lines WHERE order_id IN (SELECT order_id FROM d)
), k AS (
  SELECT count(*) AS delivered_orders, count(*) FILTER (WHERE late) AS late_orders,
         100.0 * count(*) FILTER (WHERE late) / count(*) AS late_rate_pct,
         quantile_cont(days, 0.5) AS median_delivery_days, avg(days) AS avg_delivery_days,
         quantile_cont(transit, 0.5) AS median_transit_days, quantile_cont(variance, 0.5) AS median_variance_days,
         count(review_score) AS reviewed_orders, avg(review_score) AS avg_score,
         100.0 * count(*) FILTER (WHERE review_score = 1) / nullif(count(review_score), 0) AS one_star_pct,
         quantile_cont(fulfil, 0.5) AS median_fulfillment_days, quantile_cont(promised, 0.5) AS median_promised_days
  FROM d
)
SELECT k.delivered_orders, k.late_orders, k.late_rate_pct, 100.0 - k.late_rate_pct AS on_time_rate_pct,
       k.median_delivery_days, k.avg_delivery_days, k.median_transit_days, k.median_variance_days,
       k.reviewed_orders, k.avg_score, k.one_star_pct, h.handoff_orders, h.late_handoffs,
       100.0 * h.late_handoffs / nullif(h.handoff_orders, 0) AS seller_late_pct,
       k.median_fulfillment_days, k.median_promised_days, f.freight_pct_weighted
FROM k, h, f
