select cast(changed_at as date) as batch_date, change_id,
  (select coalesce(max(order_id), 0) from shop_orders) + row_number() over (order by cast(changed_at as date), change_id) as order_id,
  customer_id, order_date, order_status from (select distinct * from order_changes) where order_id is null
