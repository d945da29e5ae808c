select * from products where price <= 0 or stock_quantity < 0
