select l.order_id, o.customer_id, cu.name, cu.city, cu.state, l.product_id, p.product_name, c.category_name, l.quantity,
  cast(cast(l.quantity as decimal(10,0)) * l.price_at_purchase as decimal(23,2)) as line_total
from order_lines l join products p on l.product_id = p.product_id join categories c on p.category_id = c.category_id
join shop_orders o on l.order_id = o.order_id join customers cu on o.customer_id = cu.customer_id
