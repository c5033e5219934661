-- Promise accuracy of delivered orders: medians of promised, actual and early days.
WITH d AS (
  SELECT date_diff('day', order_purchase_timestamp::DATE, order_estimated_delivery_date::DATE) AS promised,
         date_diff('microsecond', order_purchase_timestamp, order_delivered_customer_date) / 86400000000.0 AS actual,
         date_diff('day', order_estimated_delivery_date::DATE, order_delivered_customer_date::DATE) AS variance
  FROM shop_orders WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
)
SELECT count(*) AS orders, quantile_cont(promised, 0.5) AS promised_days,
       quantile_cont(actual, 0.5) AS actual_days, quantile_cont(-variance, 0.5) AS days_early,
       100.0 * avg(CASE WHEN abs(variance) <= 3 THEN 1.0 ELSE 0.0 END) AS within_3_days_pct
FROM d
