select 'duplicate_key' as check_name, 'customers' as table_name, (select count(*) from (select customer_id from customers group by 1 having count(*) > 1))::bigint as violations
union all select 'duplicate_key', 'categories', (select count(*) from (select category_id from categories group by 1 having count(*) > 1))::bigint
union all select 'duplicate_key', 'shop_orders', (select count(*) from (select order_id from shop_orders group by 1 having count(*) > 1))::bigint
union all select 'duplicate_line', 'order_lines', (select count(*) from (select order_id, product_id from order_lines group by 1, 2 having count(*) > 1))::bigint
union all select 'invalid_line', 'order_lines', (select count(*) from order_lines where quantity <= 0 or price_at_purchase <= 0)::bigint
union all select 'invalid_product', 'products', (select count(*) from products where price <= 0 or stock_quantity < 0)::bigint
union all select 'negative_payment', 'payments', (select count(*) from payments where amount < 0)::bigint
union all select 'invalid_rating', 'sellers', (select count(*) from sellers where not (rating between 1 and 5) or isnan(rating))::bigint
union all select 'orphan_line', 'order_lines', (select count(*) from order_lines l where not exists (select 1 from products p where p.product_id = l.product_id))::bigint
