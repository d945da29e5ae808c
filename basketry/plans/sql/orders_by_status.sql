select order_status, count(*)::bigint as order_count from shop_orders group by order_status
