select cu.customer_id, cu.name, cu.city, cu.state, o.order_id, o.order_date, o.order_status,
  l.product_id, l.quantity, l.price_at_purchase,
  cast(cast(l.quantity as decimal(10,0)) * l.price_at_purchase as decimal(23,2)) as line_total
from customers cu join shop_orders o on cu.customer_id = o.customer_id join order_lines l on o.order_id = l.order_id
