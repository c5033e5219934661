-- People versus customer records, and distinct sellers, products and states.
SELECT (SELECT count(*) FROM shop_customers) AS customer_records,
       (SELECT count(DISTINCT customer_unique_id) FROM shop_customers) AS persons,
       (SELECT count(*) FROM (SELECT customer_unique_id FROM shop_customers WHERE customer_unique_id IS NOT NULL
                              GROUP BY 1 HAVING count(*) > 1)) AS returning_persons,
       (SELECT count(DISTINCT seller_id) FROM sellers) AS sellers,
       (SELECT count(DISTINCT seller_id) FROM order_lines) AS active_sellers,
       (SELECT count(*) FROM products) AS products,
       (SELECT count(DISTINCT product_id) FROM order_lines) AS sold_products,
       (SELECT count(DISTINCT customer_state) FROM shop_customers) AS customer_states,
       (SELECT count(DISTINCT seller_state) FROM sellers) AS seller_states
