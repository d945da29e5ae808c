with ids as (select distinct order_id from shop_orders),
lr as (select order_id, sum(cast(quantity as decimal(10,0)) * price_at_purchase) as line_revenue from order_lines group by order_id),
pa as (select order_id, sum(amount) as paid_amount from payments where payment_status = 'Success' group by order_id)
select ids.order_id, cast(lr.line_revenue as decimal(38,2)) as line_revenue, cast(pa.paid_amount as decimal(38,2)) as paid_amount,
  cast(pa.paid_amount - lr.line_revenue as decimal(38,2)) as difference
from ids left join lr on ids.order_id = lr.order_id left join pa on ids.order_id = pa.order_id
