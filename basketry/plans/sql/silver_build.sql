select 'silver_customers' as table_name, count(*)::bigint as row_count from customers
union all select 'silver_categories' as table_name, count(*)::bigint as row_count from categories
union all select 'silver_products' as table_name, count(*)::bigint as row_count from products
union all select 'silver_sellers' as table_name, count(*)::bigint as row_count from sellers
union all select 'silver_orders' as table_name, count(*)::bigint as row_count from shop_orders
union all select 'silver_order_items' as table_name, count(*)::bigint as row_count from order_lines
union all select 'silver_payments' as table_name, count(*)::bigint as row_count from payments
