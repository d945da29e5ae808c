select p.product_id, p.product_name, cast(sum(l.quantity) as bigint) as total_quantity
from order_lines l join products p on l.product_id = p.product_id group by p.product_id, p.product_name
order by total_quantity desc nulls last
