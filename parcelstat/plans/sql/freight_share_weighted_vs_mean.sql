-- Weighted freight share versus the mean and median of per-order shares.
WITH s AS (
  SELECT order_id, sum(price) AS v, sum(freight_value) AS f FROM order_lines GROUP BY order_id
), d AS (
  SELECT s.v, s.f, s.f::DOUBLE * 100.0 / nullif(s.v::DOUBLE, 0) AS share
  FROM shop_orders o JOIN s ON s.order_id = o.order_id
  WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
)
SELECT count(*) AS orders, 100.0 * sum(f)::DOUBLE / nullif(sum(v)::DOUBLE, 0) AS weighted_pct,
       avg(share) AS mean_pct, quantile_cont(share, 0.5) AS median_pct
FROM d
