select cast(payment_id as varchar) as payment_id, amount, payment_date from payments
order by payment_date desc nulls last, payments.payment_id desc limit 20
