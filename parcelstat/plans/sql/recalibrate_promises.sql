-- The shortest promise per state that 95 per cent of the orders before June 2018 would have met, tested on later ones.
WITH d AS (
  SELECT c.customer_state, coalesce(order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE, false) AS late, order_purchase_timestamp < TIMESTAMP '2018-06-01' AS history,
         date_diff('day', order_purchase_timestamp::DATE, order_delivered_customer_date::DATE) AS days,
         date_diff('day', order_purchase_timestamp::DATE, order_estimated_delivery_date::DATE) AS promised
  FROM shop_orders o JOIN shop_customers c ON c.customer_id = o.customer_id WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL AND customer_state IS NOT NULL
), h AS (
  SELECT customer_state, count(*) AS orders, quantile_cont(promised, 0.5) AS promised_days, avg(late::INTEGER) AS late_rate,
         greatest(0, list_sort(list(days))[((95 * count(*) + 99) // 100)::BIGINT]) AS proposed_days
  FROM d WHERE history GROUP BY customer_state
)
SELECT h.customer_state, h.orders, h.promised_days::DOUBLE AS promised_days, h.late_rate, h.proposed_days, count(d.days) AS test_orders,
       avg(d.late::INTEGER) AS test_late_rate, avg((d.days > h.proposed_days)::INTEGER) AS test_late_rate_proposed
FROM h LEFT JOIN d ON d.customer_state = h.customer_state AND NOT d.history GROUP BY ALL
