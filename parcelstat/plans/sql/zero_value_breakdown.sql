-- Payment type mix with zero values and zero installments.
SELECT payment_type, count(*) AS payments, count(*) FILTER (WHERE payment_value = 0) AS zero_value,
       count(*) FILTER (WHERE payment_installments = 0) AS zero_installments
FROM order_payments GROUP BY payment_type
