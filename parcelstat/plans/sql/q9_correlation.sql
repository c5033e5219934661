-- Pearson correlation across customer states between median days early and late rate.
WITH d AS (
  SELECT c.customer_state,
         date_diff('day', o.order_estimated_delivery_date::DATE, o.order_delivered_customer_date::DATE) AS variance
  FROM shop_orders o JOIN shop_customers c ON c.customer_id = o.customer_id
  WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
    AND c.customer_state IS NOT NULL
), s AS (
  SELECT customer_state, quantile_cont(-variance, 0.5) AS days_early,
         count(*) FILTER (WHERE variance > 0) / count(*)::DOUBLE AS late_rate
  FROM d GROUP BY customer_state
)
SELECT count(*) AS states,
       CASE WHEN count(*) >= 2 AND stddev_pop(days_early) > 0 AND stddev_pop(late_rate) > 0
            THEN corr(days_early, late_rate) END AS correlation
FROM s
