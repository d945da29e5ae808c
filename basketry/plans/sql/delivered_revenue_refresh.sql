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
  where not exists (select 1 from shop_orders o where o.order_id = l.order_id)),
silver_merged as (select *, cast(case when order_status = 'Delivered' then 1 else 0 end as integer) as is_completed,
  cast(year(order_date) as integer) as order_year, cast(month(order_date) as integer) as order_month from merged),
before as (select cast(year(o.order_date) as integer) as order_year, cast(month(o.order_date) as integer) as order_month, cast(sum(cast(l.quantity as decimal(10,0)) * l.price_at_purchase) as decimal(38,2)) as revenue
  from shop_orders o join order_lines l on o.order_id = l.order_id where o.order_status = 'Delivered' group by 1, 2),
after as (select cast(year(o.order_date) as integer) as order_year, cast(month(o.order_date) as integer) as order_month, cast(sum(cast(l.quantity as decimal(10,0)) * l.price_at_purchase) as decimal(38,2)) as revenue
  from silver_merged o join order_lines l on o.order_id = l.order_id where o.order_status = 'Delivered' group by 1, 2)
select coalesce(a.order_year, b.order_year) as order_year, coalesce(a.order_month, b.order_month) as order_month,
  b.revenue as revenue_before, a.revenue as revenue_after
from before b full join after a on a.order_year is not distinct from b.order_year and a.order_month is not distinct from b.order_month
order by 1 nulls first, 2 nulls first
