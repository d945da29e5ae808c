select p.product_id, p.product_name,
  cast(sum(cast(l.quantity as decimal(10,0)) * l.price_at_purchase) as decimal(38,2)) as total_revenue
from order_lines l join products p on l.product_id = p.product_id group by p.product_id, p.product_name
order by total_revenue desc nulls last
