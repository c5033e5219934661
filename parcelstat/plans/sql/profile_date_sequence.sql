-- Orders whose dates run in an impossible order, per rule.
SELECT rule, CAST(rule_order AS INTEGER) AS rule_order, both_present, violations,
       100.0 * violations / nullif(both_present, 0) AS violation_pct
FROM (
SELECT 'purchase <= approved' AS rule, 1 AS rule_order, count(*) FILTER (WHERE order_purchase_timestamp IS NOT NULL AND order_approved_at IS NOT NULL) AS both_present,
       count(*) FILTER (WHERE order_purchase_timestamp > order_approved_at) AS violations FROM shop_orders
UNION ALL
SELECT 'approved <= carrier' AS rule, 2 AS rule_order, count(*) FILTER (WHERE order_approved_at IS NOT NULL AND order_delivered_carrier_date IS NOT NULL) AS both_present,
       count(*) FILTER (WHERE order_approved_at > order_delivered_carrier_date) AS violations FROM shop_orders
UNION ALL
SELECT 'carrier <= delivered' AS rule, 3 AS rule_order, count(*) FILTER (WHERE order_delivered_carrier_date IS NOT NULL AND order_delivered_customer_date IS NOT NULL) AS both_present,
       count(*) FILTER (WHERE order_delivered_carrier_date > order_delivered_customer_date) AS violations FROM shop_orders
UNION ALL
SELECT 'purchase <= delivered' AS rule, 4 AS rule_order, count(*) FILTER (WHERE order_purchase_timestamp IS NOT NULL AND order_delivered_customer_date IS NOT NULL) AS both_present,
       count(*) FILTER (WHERE order_purchase_timestamp > order_delivered_customer_date) AS violations FROM shop_orders
UNION ALL
SELECT 'purchase <= estimated' AS rule, 5 AS rule_order, count(*) FILTER (WHERE order_purchase_timestamp IS NOT NULL AND order_estimated_delivery_date IS NOT NULL) AS both_present,
       count(*) FILTER (WHERE order_purchase_timestamp > order_estimated_delivery_date) AS violations FROM shop_orders
)
