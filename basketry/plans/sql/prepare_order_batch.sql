with b as (with ch as (select distinct * from order_changes),
m as (select coalesce(max(order_id), 0) as m from shop_orders)
select change_id, (select m from m) + row_number() over (order by change_id) as order_id,
  customer_id, order_date, order_status, changed_at from ch where order_id is null),
d as (select max(order_date) as latest from shop_orders),
dated as (select b.order_id, b.customer_id, cast(d.latest + 3 as date) as order_date, b.order_status from b, d)
select *, cast(case when order_status = 'Delivered' then 1 else 0 end as integer) as is_completed,
  cast(year(order_date) as integer) as order_year, cast(month(order_date) as integer) as order_month from dated
