select c.category_name, cast(year(o.order_date) as integer) as order_year,
  cast(month(o.order_date) as integer) as order_month,
  cast(sum(cast(l.quantity as decimal(10,0)) * l.price_at_purchase) as decimal(38,2)) as total_revenue
from order_lines l join products p on l.product_id = p.product_id join categories c on p.category_id = c.category_id
join shop_orders o on l.order_id = o.order_id group by 1, 2, 3
