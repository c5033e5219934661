-- Order fact: one row per order with line summary, flags, durations and latest review.
WITH lp AS (
  SELECT ol.order_id, ol.seller_id, ol.price, ol.freight_value, ol.shipping_limit_date,
         coalesce(cn.product_category_name_english, p.product_category_name, 'unknown') AS cat,
         CASE WHEN p.product_weight_g = 0 THEN NULL ELSE p.product_weight_g END AS w
  FROM order_lines ol
  LEFT JOIN products p ON p.product_id = ol.product_id
  LEFT JOIN category_names cn ON cn.product_category_name = p.product_category_name
), s AS (
  SELECT order_id, count(*) AS order_item_count, count(DISTINCT seller_id) AS seller_count,
         sum(price) AS order_value, sum(freight_value) AS freight_cost,
         max(shipping_limit_date) AS shipping_deadline,
         CASE WHEN count(DISTINCT seller_id) = 1 THEN min(seller_id) END AS seller_id,
         CASE WHEN min(cat) = max(cat) THEN min(cat) END AS main_category,
         CASE WHEN count(w) = count(*) THEN sum(w) / 1000.0 END AS order_weight_kg
  FROM lp GROUP BY order_id
), r AS (
  SELECT order_id, review_score,
         row_number() OVER (PARTITION BY order_id ORDER BY review_creation_date DESC,
                            review_answer_timestamp DESC, review_id DESC) AS rn
  FROM order_reviews
), o AS (
  SELECT *,
         coalesce(order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL, false) AS is_delivered
  FROM shop_orders
), f AS (
  SELECT o.*, s.*, r.review_score,
         coalesce(o.is_delivered AND o.order_delivered_carrier_date IS NOT NULL
                  AND o.order_delivered_carrier_date <= o.order_delivered_customer_date, false) AS valid_transit_time,
         CASE WHEN o.is_delivered THEN date_diff('microsecond', o.order_purchase_timestamp, o.order_delivered_customer_date) / 86400000000.0 END AS total_delivery_time
  FROM o LEFT JOIN s ON s.order_id = o.order_id LEFT JOIN r ON r.order_id = o.order_id AND r.rn = 1
)
SELECT order_id, customer_id, seller_id, order_status,
       order_purchase_timestamp AS purchase_date, order_approved_at AS approval_date,
       order_delivered_carrier_date AS carrier_handoff_date, order_delivered_customer_date AS delivered_date,
       order_estimated_delivery_date AS estimated_date, shipping_deadline,
       is_delivered,
       coalesce(is_delivered AND order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE, false) AS is_late,
       coalesce(is_delivered AND order_delivered_customer_date::DATE = DATE '2017-09-19' AND total_delivery_time > 60, false) AS suspicious_date,
       valid_transit_time,
       coalesce(seller_count = 1 AND order_delivered_carrier_date > shipping_deadline, false) AS seller_late,
       date_diff('microsecond', order_purchase_timestamp, order_approved_at) / 86400000000.0 AS approval_time,
       date_diff('microsecond', order_approved_at, order_delivered_carrier_date) / 86400000000.0 AS fulfillment_time,
       CASE WHEN valid_transit_time THEN date_diff('microsecond', order_delivered_carrier_date, order_delivered_customer_date) / 86400000000.0 END AS transit_time,
       total_delivery_time,
       CASE WHEN is_delivered THEN date_diff('day', order_estimated_delivery_date::DATE, order_delivered_customer_date::DATE) END AS delivery_variance,
       coalesce(order_item_count, 0) AS order_item_count, coalesce(seller_count, 0) AS seller_count,
       order_value, freight_cost,
       freight_cost::DOUBLE * 100.0 / nullif(order_value::DOUBLE, 0) AS freight_pct,
       review_score,
       CASE WHEN review_score IN (1, 2) THEN 'Negative' WHEN review_score = 3 THEN 'Neutral'
            WHEN review_score IN (4, 5) THEN 'Positive' END AS review_group,
       main_category, order_weight_kg
FROM f
