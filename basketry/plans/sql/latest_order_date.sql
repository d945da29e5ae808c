select max(order_date) as latest_order_date from shop_orders
