-- Open orders at the end of each day, by comparing every order with every day.
WITH o AS (
  SELECT order_purchase_timestamp::DATE AS p, order_delivered_carrier_date::DATE AS h, order_delivered_customer_date::DATE AS c,
         order_estimated_delivery_date::DATE AS e
  FROM shop_orders
  WHERE coalesce(order_status, '') NOT IN ('canceled', 'unavailable')
    AND NOT (coalesce(order_status, '') = 'delivered' AND order_delivered_customer_date IS NULL)
), days AS (
  SELECT unnest(generate_series(min(order_purchase_timestamp)::DATE, max(order_purchase_timestamp)::DATE, INTERVAL 1 DAY))::DATE AS day FROM shop_orders
)
SELECT day, count(p) AS open_orders, count(p) FILTER (h IS NULL OR h > day) AS waiting_handoff,
       count(p) FILTER (h <= day) AS in_transit, count(p) FILTER (day > e) AS overdue
FROM days LEFT JOIN o ON p <= day AND (c IS NULL OR c > day)
GROUP BY day
