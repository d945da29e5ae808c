select 'customers' as table_name, customer_id::bigint as key_value, count(*)::bigint as occurrences from customers group by customer_id having count(*) > 1
union all select 'categories', category_id::bigint, count(*)::bigint from categories group by category_id having count(*) > 1
union all select 'shop_orders', order_id::bigint, count(*)::bigint from shop_orders group by order_id having count(*) > 1
