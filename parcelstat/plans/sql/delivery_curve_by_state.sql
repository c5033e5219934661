-- Product-limit curve of the days until delivery per state.
WITH e AS (SELECT greatest(max(order_purchase_timestamp), max(order_delivered_customer_date))::DATE AS last FROM shop_orders),
o AS (
  SELECT c.customer_state, order_delivered_customer_date IS NOT NULL AS done,
         greatest(0, date_diff('day', order_purchase_timestamp::DATE, coalesce(order_delivered_customer_date::DATE, e.last))) AS days
  FROM shop_orders o JOIN shop_customers c ON c.customer_id = o.customer_id, e
  WHERE coalesce(order_status, '') NOT IN ('canceled', 'unavailable') AND NOT (coalesce(order_status, '') = 'delivered' AND order_delivered_customer_date IS NULL)
    AND customer_state IS NOT NULL
), d AS (SELECT customer_state, days, count(*) AS delivered FROM o WHERE done GROUP BY ALL),
w AS (SELECT d.*, (SELECT count(*) FROM o WHERE o.customer_state = d.customer_state AND o.days >= d.days) AS waiting FROM d)
SELECT customer_state, days, delivered, waiting,
       1 - (SELECT product(1 - v.delivered / v.waiting) FROM w v WHERE v.customer_state = w.customer_state AND v.days <= w.days) AS share_delivered
FROM w
