-- Orders touched by each data problem per purchase month, one question for each problem.
WITH x AS (
  SELECT l.order_id, p.product_category_name AS category, p.product_weight_g AS weight FROM order_lines l LEFT JOIN products p ON p.product_id = l.product_id
), o AS (
  SELECT order_id, strftime(order_purchase_timestamp, '%Y-%m') AS month, order_status AS s, order_approved_at AS a, order_delivered_carrier_date AS h, order_delivered_customer_date AS c,
         coalesce(order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL, false) AS del,
         date_diff('microsecond', order_purchase_timestamp, order_delivered_customer_date) / 86400e6 AS days
  FROM shop_orders WHERE order_purchase_timestamp IS NOT NULL
), f AS (
  SELECT month, 'delivered_undated' AS problem, count(*) FILTER (s = 'delivered' AND c IS NULL) AS affected_orders, count(*) AS orders FROM o GROUP BY month
  UNION ALL SELECT month, 'dated_undelivered' AS problem, count(*) FILTER (coalesce(s, '') <> 'delivered' AND c IS NOT NULL) AS affected_orders, count(*) AS orders FROM o GROUP BY month
  UNION ALL SELECT month, 'bulk_dated' AS problem, count(*) FILTER (del AND c::DATE = DATE '2017-09-19' AND days > 60) AS affected_orders, count(*) AS orders FROM o GROUP BY month
  UNION ALL SELECT month, 'over_60_days' AS problem, count(*) FILTER (del AND days > 60) AS affected_orders, count(*) AS orders FROM o GROUP BY month
  UNION ALL SELECT month, 'no_handoff' AS problem, count(*) FILTER (del AND h IS NULL) AS affected_orders, count(*) AS orders FROM o GROUP BY month
  UNION ALL SELECT month, 'delivered_before_handoff' AS problem, count(*) FILTER (del AND h > c) AS affected_orders, count(*) AS orders FROM o GROUP BY month
  UNION ALL SELECT month, 'handoff_before_approval' AS problem, count(*) FILTER (h < a) AS affected_orders, count(*) AS orders FROM o GROUP BY month
  UNION ALL SELECT month, 'no_approval' AS problem, count(*) FILTER (a IS NULL) AS affected_orders, count(*) AS orders FROM o GROUP BY month
  UNION ALL SELECT month, 'several_reviews' AS problem, count(*) FILTER ((SELECT count(*) FROM order_reviews r WHERE r.order_id = o.order_id) > 1) AS affected_orders, count(*) AS orders FROM o GROUP BY month
  UNION ALL SELECT month, 'no_review' AS problem, count(*) FILTER (del AND NOT EXISTS (FROM order_reviews r WHERE r.order_id = o.order_id)) AS affected_orders, count(*) AS orders FROM o GROUP BY month
  UNION ALL SELECT month, 'several_sellers' AS problem, count(*) FILTER ((SELECT count(DISTINCT seller_id) FROM order_lines l WHERE l.order_id = o.order_id) > 1) AS affected_orders, count(*) AS orders FROM o GROUP BY month
  UNION ALL SELECT month, 'free_freight' AS problem, count(*) FILTER (EXISTS (FROM order_lines l WHERE l.order_id = o.order_id AND freight_value = 0)) AS affected_orders, count(*) AS orders FROM o GROUP BY month
  UNION ALL SELECT month, 'bad_payment' AS problem, count(*) FILTER (EXISTS (FROM order_payments p WHERE p.order_id = o.order_id AND (payment_type = 'not_defined' OR payment_installments = 0))) AS affected_orders, count(*) AS orders FROM o GROUP BY month
  UNION ALL SELECT month, 'no_category' AS problem, count(*) FILTER (EXISTS (FROM x WHERE x.order_id = o.order_id AND category IS NULL)) AS affected_orders, count(*) AS orders FROM o GROUP BY month
  UNION ALL SELECT month, 'untranslated' AS problem, count(*) FILTER (EXISTS (FROM x WHERE x.order_id = o.order_id AND category NOT IN (SELECT product_category_name FROM category_names))) AS affected_orders, count(*) AS orders FROM o GROUP BY month
  UNION ALL SELECT month, 'no_weight' AS problem, count(*) FILTER (EXISTS (FROM x WHERE x.order_id = o.order_id AND coalesce(weight, 0) = 0)) AS affected_orders, count(*) AS orders FROM o GROUP BY month
)
SELECT month, problem, affected_orders, orders, affected_orders / orders AS affected_share FROM f
