select 'bronze_customers' as table_name, count(*)::bigint as row_count from customers
union all select 'bronze_categories' as table_name, count(*)::bigint as row_count from categories
union all select 'bronze_products' as table_name, count(*)::bigint as row_count from products
union all select 'bronze_sellers' as table_name, count(*)::bigint as row_count from sellers
union all select 'bronze_orders' as table_name, count(*)::bigint as row_count from shop_orders
union all select 'bronze_order_items' as table_name, count(*)::bigint as row_count from order_lines
union all select 'bronze_payments' as table_name, count(*)::bigint as row_count from payments
