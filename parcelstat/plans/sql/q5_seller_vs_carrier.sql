-- Single-seller delivered orders with a handoff: seller-late and customer-late rates per period.
WITH s AS (
  SELECT order_id, max(shipping_limit_date) AS deadline
  FROM order_lines GROUP BY order_id HAVING count(DISTINCT seller_id) = 1
), b AS (
  SELECT CASE WHEN strftime(o.order_purchase_timestamp, '%Y-%m') IN ('2018-02', '2018-03')
              THEN 'Feb-Mar 2018' ELSE 'Other months' END AS period,
         o.order_delivered_carrier_date > s.deadline AS seller_late,
         o.order_delivered_customer_date::DATE > o.order_estimated_delivery_date::DATE AS is_late
  FROM shop_orders o JOIN s ON s.order_id = o.order_id
  WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
    AND o.order_delivered_carrier_date IS NOT NULL
)
SELECT period, count(*) AS orders,
       100.0 * avg(CASE WHEN seller_late THEN 1.0 ELSE 0.0 END) AS seller_late_pct,
       100.0 * avg(CASE WHEN is_late THEN 1.0 ELSE 0.0 END) AS customer_late_pct,
       100.0 * avg(CASE WHEN NOT seller_late THEN (CASE WHEN is_late THEN 1.0 ELSE 0.0 END) END) AS late_when_seller_on_time_pct
FROM b GROUP BY period
