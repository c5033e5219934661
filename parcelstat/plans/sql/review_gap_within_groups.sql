-- Review gap of late orders, overall and within the same seller, category or state.
WITH r AS (
  SELECT order_id, review_score,
         row_number() OVER (PARTITION BY order_id ORDER BY review_creation_date DESC,
                            review_answer_timestamp DESC, review_id DESC) AS rn
  FROM order_reviews
), p AS (
  SELECT l.*, coalesce(n.product_category_name_english, p.product_category_name, 'unknown') AS category
  FROM order_lines l LEFT JOIN products p ON p.product_id = l.product_id LEFT JOIN category_names n ON n.product_category_name = p.product_category_name
), s AS (
  SELECT order_id, CASE WHEN count(DISTINCT seller_id) = 1 THEN min(seller_id) END AS seller, CASE WHEN count(DISTINCT category) = 1 THEN min(category) END AS category
  FROM p GROUP BY order_id
), b AS (
  SELECT coalesce(order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE, false) AS late, r.review_score AS score, s.seller, s.category, c.customer_state
  FROM shop_orders o JOIN r ON r.order_id = o.order_id AND rn = 1 LEFT JOIN s ON s.order_id = o.order_id LEFT JOIN shop_customers c ON c.customer_id = o.customer_id
  WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
), u AS (
  SELECT 'seller' AS factor, seller AS value, late, score FROM b UNION ALL SELECT 'category', category, late, score FROM b
  UNION ALL SELECT 'customer_state', customer_state, late, score FROM b
), g AS (
  SELECT factor, value, count(*) FILTER (late) AS n_late, count(*) FILTER (NOT late) AS n_on, sum(score) FILTER (late) AS s_late, sum(score) FILTER (NOT late) AS s_on
  FROM u WHERE value IS NOT NULL GROUP BY ALL HAVING n_late > 0 AND n_on > 0
)
SELECT f.factor, count(g.value) AS groups, coalesce(sum(n_late), 0) AS late_orders, coalesce(sum(n_on), 0) AS on_time_orders,
       sum(s_late) / sum(n_late) - sum(s_on) / sum(n_on) AS raw_gap, sum(n_late * (s_late / n_late - s_on / n_on)) / sum(n_late) AS adjusted_gap
FROM (VALUES ('seller'), ('category'), ('customer_state')) f(factor) LEFT JOIN g ON g.factor = f.factor GROUP BY f.factor
