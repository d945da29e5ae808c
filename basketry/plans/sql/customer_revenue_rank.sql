with r as (select cu.customer_id, cu.name,
  cast(sum(cast(l.quantity as decimal(10,0)) * l.price_at_purchase) as decimal(38,2)) as total_revenue
from customers cu join shop_orders o on cu.customer_id = o.customer_id join order_lines l on o.order_id = l.order_id
group by cu.customer_id, cu.name)
select customer_id, name, total_revenue, cast(rank() over (order by total_revenue desc nulls last) as integer) as rank
from r order by rank, customer_id
