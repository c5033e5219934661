-- Per state: spike-month versus other-month late rate and share of all spike lateness.
WITH d AS (
  SELECT c.customer_state,
         strftime(o.order_purchase_timestamp, '%Y-%m') IN ('2018-02', '2018-03') AS spike,
         o.order_delivered_customer_date::DATE > o.order_estimated_delivery_date::DATE AS late
  FROM shop_orders o JOIN shop_customers c ON c.customer_id = o.customer_id
  WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL AND c.customer_state IS NOT NULL
), p AS (
  SELECT customer_state, count(*) FILTER (WHERE spike) AS spike_orders,
         count(*) FILTER (WHERE spike AND late) AS spike_late_orders,
         count(*) FILTER (WHERE NOT spike) AS other_orders,
         count(*) FILTER (WHERE NOT spike AND late) AS other_late
  FROM d GROUP BY customer_state
)
SELECT customer_state, spike_orders, spike_late_orders,
       spike_late_orders / nullif(spike_orders, 0)::DOUBLE AS spike_late_rate,
       other_orders, other_late / nullif(other_orders, 0)::DOUBLE AS other_late_rate,
       100.0 * spike_late_orders / nullif(sum(spike_late_orders) OVER (), 0) AS share_of_spike_late_pct
FROM p
