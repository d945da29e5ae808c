select * from shop_orders where order_date = date '2025-12-24'
