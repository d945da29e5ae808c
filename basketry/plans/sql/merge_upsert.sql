with ch as (select distinct * from order_changes where order_id is not null),
latest as (select * from (select *, row_number() over (partition by order_id order by changed_at desc, change_id desc) as rn from ch) where rn = 1)
select o.order_id,
  case when l.order_id is null then o.customer_id else l.customer_id end as customer_id,
  case when l.order_id is null then o.order_date else l.order_date end as order_date,
  case when l.order_id is null then o.order_status else l.order_status end as order_status
from shop_orders o left join latest l on o.order_id = l.order_id
union all
select l.order_id, l.customer_id, l.order_date, l.order_status from latest l
where not exists (select 1 from shop_orders o where o.order_id = l.order_id)
