-- Delivery baseline over delivered orders (status 'delivered' with a delivery date).
WITH d AS (
  SELECT
    o.order_delivered_customer_date::DATE > o.order_estimated_delivery_date::DATE AS is_late,
    date_diff('microsecond', o.order_purchase_timestamp, o.order_delivered_customer_date) / 86400000000.0 AS total_days,
    CASE WHEN o.order_delivered_carrier_date IS NOT NULL
          AND o.order_delivered_carrier_date <= o.order_delivered_customer_date
         THEN date_diff('microsecond', o.order_delivered_carrier_date, o.order_delivered_customer_date) / 86400000000.0 END AS transit_days,
    date_diff('day', o.order_estimated_delivery_date::DATE, o.order_delivered_customer_date::DATE) AS variance
  FROM shop_orders o
  WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
)
SELECT count(*) AS delivered_orders,
       count(*) FILTER (WHERE is_late) AS late_orders,
       100.0 * count(*) FILTER (WHERE is_late) / count(*) AS late_rate_pct,
       quantile_cont(total_days, 0.5) AS median_delivery_days,
       avg(total_days) AS average_delivery_days,
       quantile_cont(transit_days, 0.5) AS median_transit_days,
       quantile_cont(variance, 0.5) AS median_days_vs_promise
FROM d
