select cast(sum(cast(l.quantity as decimal(10,0)) * l.price_at_purchase) as decimal(38,2)) as revenue
from shop_orders o join order_lines l on o.order_id = l.order_id where o.order_status = 'Delivered'
