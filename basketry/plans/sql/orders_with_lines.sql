select o.order_id, o.customer_id, o.order_date, o.order_status, l.product_id, l.quantity, l.price_at_purchase,
  cast(cast(l.quantity as decimal(10,0)) * l.price_at_purchase as decimal(23,2)) as line_total
from shop_orders o join order_lines l on o.order_id = l.order_id
