-- Persons who buy again within 180 days after their first order arrived.
WITH o AS (
  SELECT o.*, c.customer_unique_id AS person,
         row_number() OVER (PARTITION BY c.customer_unique_id ORDER BY order_purchase_timestamp, order_id) AS n
  FROM shop_orders o JOIN shop_customers c ON c.customer_id = o.customer_id WHERE c.customer_unique_id IS NOT NULL
), f AS (
  SELECT person, order_id, order_delivered_customer_date AS arrived, CASE WHEN order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE THEN 'Late' ELSE 'On time' END AS "group"
  FROM o WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL AND n = 1 AND order_delivered_customer_date + INTERVAL 180 DAY <= (SELECT max(order_purchase_timestamp) FROM shop_orders)
), v AS (
  SELECT f.person, count(DISTINCT o.order_id) AS later, sum(l.price) AS price
  FROM f JOIN o ON o.person = f.person AND o.n > 1 AND o.order_purchase_timestamp > arrived AND o.order_purchase_timestamp <= arrived + INTERVAL 180 DAY
  LEFT JOIN order_lines l ON l.order_id = o.order_id
  GROUP BY f.person
)
SELECT "group", count(*) AS persons, count(v.later) AS returned, count(v.later) / count(*) AS return_rate, coalesce(sum(v.price), 0)::DECIMAL(18, 2) AS later_value
FROM f LEFT JOIN v ON v.person = f.person GROUP BY "group"
