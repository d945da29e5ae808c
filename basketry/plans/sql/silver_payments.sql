select cast(payment_id as varchar) as payment_id, order_id, payment_method, amount, payment_status, payment_date from payments
