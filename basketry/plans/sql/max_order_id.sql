select max(order_id) as max_order_id from shop_orders
