with ch as (select distinct * from order_changes),
m as (select coalesce(max(order_id), 0) as m from shop_orders),
keyless as (select change_id, (select m from m) + row_number() over (order by change_id) as order_id,
  customer_id, order_date, order_status, changed_at from ch where order_id is null),
keyed as (select change_id, order_id, customer_id, order_date, order_status, changed_at from ch where order_id is not null
  union all select * from keyless),
versions as (select distinct order_id, cast(null as bigint) as change_id, customer_id, order_date, order_status, cast(null as timestamp) as valid_from from shop_orders
  union all select order_id, change_id, customer_id, order_date, order_status, changed_at from keyed)
select *, lead(valid_from) over w as valid_to, lead(true) over w is null as is_current
from versions window w as (partition by order_id order by valid_from nulls first, change_id nulls first)
