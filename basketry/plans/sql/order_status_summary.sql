select
  count(*) filter (where order_status = 'Delivered')::bigint as delivered_orders,
  count(*) filter (where order_status = 'Cancelled')::bigint as cancelled_orders,
  count(*) filter (where order_status = 'Pending')::bigint as pending_orders,
  count(*) filter (where order_status = 'Out for Delivery')::bigint as out_for_delivery_orders,
  count(*) filter (where order_status = 'Preparing')::bigint as preparing_orders
from shop_orders
