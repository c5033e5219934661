-- Payments with 'not_defined' type replaced by 'unknown' and 0 installments by null.
SELECT order_id, payment_sequential,
       CASE WHEN payment_type = 'not_defined' THEN 'unknown' ELSE payment_type END AS payment_type,
       CASE WHEN payment_installments = 0 THEN NULL ELSE payment_installments END AS payment_installments,
       payment_value
FROM order_payments
