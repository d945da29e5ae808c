select payment_method, cast(sum(amount) as decimal(38,2)) as total_amount from payments
where payment_status = 'Success' group by payment_method order by total_amount desc nulls last
