select l.order_id, l.product_id, p.product_name, s.seller_id, s.seller_name, l.quantity, l.price_at_purchase,
  cast(cast(l.quantity as decimal(10,0)) * l.price_at_purchase as decimal(23,2)) as line_total
from order_lines l join products p on l.product_id = p.product_id join sellers s on p.seller_id = s.seller_id
