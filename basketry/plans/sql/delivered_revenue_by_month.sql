select cast(year(o.order_date) as integer) as order_year, cast(month(o.order_date) as integer) as order_month,
  cast(sum(cast(l.quantity as decimal(10,0)) * l.price_at_purchase) as decimal(38,2)) as total_revenue
from shop_orders o join order_lines l on o.order_id = l.order_id where o.order_status = 'Delivered'
group by 1, 2 order by 1 nulls first, 2 nulls first
