with sold as (select c.category_name, cast(date_trunc('month', o.order_date) as date) as month, cu.state, o.order_id,
    cast(l.quantity as decimal(10,0)) * l.price_at_purchase as line_total
  from customers cu join shop_orders o on cu.customer_id = o.customer_id join order_lines l on o.order_id = l.order_id
  join products p on l.product_id = p.product_id join categories c on p.category_id = c.category_id)
select grouping(category_name) = 0 as by_category, grouping(month) = 0 as by_month, grouping(state) = 0 as by_state,
  category_name, month, state, cast(sum(line_total) as decimal(38,2)) as total_revenue, count(distinct order_id) as orders
from sold group by cube (category_name, month, state) having count(*) > 0
