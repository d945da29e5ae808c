select count(*)::bigint as total_orders,
  count(*) filter (where order_status = 'Cancelled')::bigint as cancelled_orders,
  cast(count(*) filter (where order_status = 'Cancelled') as double) / nullif(cast(count(*) as double), 0) * 100 as cancellation_rate
from shop_orders
