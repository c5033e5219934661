-- Hours by which approval follows the carrier handoff, with the statuses of those orders.
WITH b AS (
  SELECT order_status, date_diff('microsecond', order_delivered_carrier_date, order_approved_at) / 3600000000.0 AS gap
  FROM shop_orders WHERE order_approved_at > order_delivered_carrier_date
), s AS (
  SELECT order_status, count(*) AS n FROM b WHERE order_status IS NOT NULL GROUP BY order_status
)
SELECT count(gap) AS count, avg(gap) AS mean, stddev_samp(gap) AS std, min(gap) AS min,
       quantile_cont(gap, 0.25) AS p25, quantile_cont(gap, 0.5) AS median, quantile_cont(gap, 0.75) AS p75,
       max(gap) AS max,
       coalesce((SELECT string_agg(order_status || ':' || n, ',' ORDER BY n DESC, order_status) FROM s), '') AS statuses
FROM b
