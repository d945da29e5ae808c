with ch as (select distinct * from order_changes),
m as (select coalesce(max(order_id), 0) as m from shop_orders)
select change_id, (select m from m) + row_number() over (order by change_id) as order_id,
  customer_id, order_date, order_status, changed_at from ch where order_id is null
