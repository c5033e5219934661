-- Share of late delivered orders purchased in 2018-02 and 2018-03.
WITH d AS (
  SELECT strftime(order_purchase_timestamp, '%Y-%m') IN ('2018-02', '2018-03') AS spike,
         order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE AS is_late
  FROM shop_orders WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
)
SELECT count(*) FILTER (WHERE is_late AND spike) AS spike_late_orders,
       count(*) FILTER (WHERE is_late) AS late_orders,
       100.0 * count(*) FILTER (WHERE is_late AND spike) / nullif(count(*) FILTER (WHERE is_late), 0) AS spike_share_pct
FROM d
