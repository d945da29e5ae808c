select customer_id, count(*)::bigint as order_count from shop_orders group by customer_id order by order_count desc
