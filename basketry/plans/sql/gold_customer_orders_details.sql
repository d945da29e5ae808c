select cu.customer_id, cu.name, o.order_id, o.order_date, o.order_status, l.product_id, p.product_name,
  c.category_name, l.quantity, cast(cast(l.quantity as decimal(10,0)) * l.price_at_purchase as decimal(23,2)) as line_total
from customers cu join shop_orders o on cu.customer_id = o.customer_id join order_lines l on o.order_id = l.order_id
join products p on l.product_id = p.product_id join categories c on p.category_id = c.category_id
