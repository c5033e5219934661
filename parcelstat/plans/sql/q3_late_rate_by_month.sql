-- Late rate of delivered orders per purchase month.
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS month, count(*) AS orders,
       count(*) FILTER (WHERE order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE) AS late_orders,
       count(*) FILTER (WHERE order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE) / count(*)::DOUBLE AS late_rate,
       100.0 * count(*) FILTER (WHERE order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE) / count(*)::DOUBLE AS late_rate_pct
FROM shop_orders
WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
GROUP BY 1
