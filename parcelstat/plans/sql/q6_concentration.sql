-- Top-tenth concentration of late handoffs among sellers with at least 20, 50, 100 orders.
WITH s AS (
  SELECT order_id, min(seller_id) AS seller_id, max(shipping_limit_date) AS deadline
  FROM order_lines GROUP BY order_id HAVING count(DISTINCT seller_id) = 1
), b AS (
  SELECT s.seller_id, o.order_delivered_carrier_date > s.deadline AS seller_late
  FROM shop_orders o JOIN s ON s.order_id = o.order_id
  WHERE o.order_delivered_carrier_date IS NOT NULL
), per_seller AS (
  SELECT seller_id, count(*) AS orders, count(*) FILTER (WHERE seller_late) AS late,
         count(*) FILTER (WHERE seller_late) / count(*)::DOUBLE AS late_rate
  FROM b GROUP BY seller_id
), big AS (
  SELECT t.min_orders, p.*,
         count(*) OVER (PARTITION BY t.min_orders) AS n_sellers,
         row_number() OVER (PARTITION BY t.min_orders ORDER BY p.late DESC, p.orders DESC, p.seller_id) AS rk
  FROM per_seller p JOIN (SELECT unnest([20, 50, 100]) AS min_orders) t ON p.orders >= t.min_orders
), flagged AS (
  SELECT *, greatest(1, CAST(round_even(0.1 * n_sellers, 0) AS BIGINT)) AS n_top FROM big
)
SELECT CAST(min_orders AS INTEGER) AS min_orders, count(*) AS sellers, max(n_top) AS top_10pct_sellers,
       100.0 * sum(CASE WHEN rk <= n_top THEN orders ELSE 0 END) / sum(orders) AS share_of_orders_pct,
       100.0 * sum(CASE WHEN rk <= n_top THEN late ELSE 0 END) / nullif(sum(late), 0) AS share_of_late_handoffs_pct,
       100.0 * quantile_cont(late_rate, 0.5) AS median_seller_late_rate_pct,
       count(*) FILTER (WHERE late_rate > 0.20) AS sellers_over_20pct_late
FROM flagged GROUP BY min_orders
