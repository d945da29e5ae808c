with ch as (select distinct * from order_changes),
m as (select coalesce(max(order_id), 0) as m from shop_orders),
keyless as (select change_id, (select m from m) + row_number() over (order by change_id) as order_id,
  customer_id, order_date, order_status, changed_at from ch where order_id is null),
keyed as (select change_id, order_id, customer_id, order_date, order_status, changed_at from ch where order_id is not null
  union all select * from keyless),
latest as (select * from (select *, row_number() over (partition by order_id order by changed_at desc, change_id desc) as rn from keyed) where rn = 1),
merged as (
  select o.order_id,
    case when l.order_id is null then o.customer_id else l.customer_id end as customer_id,
    case when l.order_id is null then o.order_date else l.order_date end as order_date,
    case when l.order_id is null then o.order_status else l.order_status end as order_status
  from shop_orders o left join latest l on o.order_id = l.order_id
  union all
  select l.order_id, l.customer_id, l.order_date, l.order_status from latest l
  where not exists (select 1 from shop_orders o where o.order_id = l.order_id))
select cu.customer_id, cu.name, o.order_id, o.order_date, o.order_status, l.product_id, p.product_name,
  c.category_name, l.quantity, cast(cast(l.quantity as decimal(10,0)) * l.price_at_purchase as decimal(23,2)) as line_total
from customers cu join merged o on cu.customer_id = o.customer_id join order_lines l on o.order_id = l.order_id
join products p on l.product_id = p.product_id join categories c on p.category_id = c.category_id
