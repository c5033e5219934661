-- Orders with several sellers or several shipping deadlines.
WITH p AS (
  SELECT order_id, count(*) AS items, count(DISTINCT seller_id) AS sellers,
         count(DISTINCT shipping_limit_date) AS deadlines
  FROM order_lines GROUP BY order_id
)
SELECT count(*) AS orders_with_lines, count(*) FILTER (WHERE sellers > 1) AS multi_seller_orders,
       count(*) FILTER (WHERE deadlines > 1) AS multi_deadline_orders,
       count(*) FILTER (WHERE deadlines > 1 AND sellers = 1) AS multi_deadline_single_seller,
       max(sellers) AS max_sellers_per_order, max(items) AS max_items_per_order
FROM p
