-- Calendar of every day between the earliest and latest order date of any kind.
WITH b AS (
  SELECT least(min(order_purchase_timestamp::DATE), min(order_approved_at::DATE), min(order_delivered_carrier_date::DATE),
               min(order_delivered_customer_date::DATE), min(order_estimated_delivery_date::DATE)) AS first_day,
         greatest(max(order_purchase_timestamp::DATE), max(order_approved_at::DATE), max(order_delivered_carrier_date::DATE),
                  max(order_delivered_customer_date::DATE), max(order_estimated_delivery_date::DATE)) AS last_day
  FROM shop_orders
), d AS (
  SELECT unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS date FROM b
)
SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter,
       CAST(month(date) AS INTEGER) AS month, monthname(date) AS month_name,
       strftime(date, '%Y-%m') AS year_month, dayname(date) AS weekday,
       isodow(date) >= 6 AS is_weekend
FROM d
