-- Promise padding and late rate per customer state.
WITH d AS (
  SELECT c.customer_state,
         date_diff('day', o.order_purchase_timestamp::DATE, o.order_estimated_delivery_date::DATE) AS promised,
         date_diff('microsecond', o.order_purchase_timestamp, o.order_delivered_customer_date) / 86400000000.0 AS actual,
         date_diff('day', o.order_estimated_delivery_date::DATE, o.order_delivered_customer_date::DATE) AS variance
  FROM shop_orders o JOIN shop_customers c ON c.customer_id = o.customer_id
  WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
    AND c.customer_state IS NOT NULL
)
SELECT customer_state, count(*) AS orders, quantile_cont(promised, 0.5) AS promised_days,
       quantile_cont(actual, 0.5) AS actual_days, quantile_cont(-variance, 0.5) AS days_early,
       count(*) FILTER (WHERE variance > 0) / count(*)::DOUBLE AS late_rate,
       100.0 * count(*) FILTER (WHERE variance > 0) / count(*)::DOUBLE AS late_rate_pct
FROM d GROUP BY customer_state
