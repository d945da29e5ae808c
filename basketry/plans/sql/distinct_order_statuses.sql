select distinct order_status from shop_orders
