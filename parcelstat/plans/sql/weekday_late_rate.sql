-- Late rate of delivered orders by ISO weekday of the purchase and of the promised day.
WITH d AS (
  SELECT order_purchase_timestamp AS purchased, order_estimated_delivery_date AS promised,
         coalesce(order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE, false) AS is_late
  FROM shop_orders
  WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
), w AS (
  SELECT 'purchase' AS weekday_of, isodow(purchased) AS weekday, dayname(purchased) AS weekday_name, is_late
  FROM d WHERE purchased IS NOT NULL
  UNION ALL
  SELECT 'promised', isodow(promised), dayname(promised), is_late
  FROM d WHERE promised IS NOT NULL
)
SELECT weekday_of, weekday, weekday_name, count(*) AS orders,
       count(*) FILTER (WHERE is_late) AS late_orders,
       100.0 * count(*) FILTER (WHERE is_late) / count(*)::DOUBLE AS late_rate_pct
FROM w GROUP BY weekday_of, weekday, weekday_name
