with silver_customers as (select *, string_split(email, '@')[2] as email_domain,
  cast(year(registration_date) as integer) as registration_year from customers),
silver_categories as (select category_id, category_name from categories),
silver_products as (select *, case when stock_quantity > 0 then 'in_stock' else 'out_of_stock' end as stock_status from products),
silver_sellers as (select seller_id, seller_name, city, rating, joining_date from sellers),
silver_orders as (select *, cast(case when order_status = 'Delivered' then 1 else 0 end as integer) as is_completed,
  cast(year(order_date) as integer) as order_year, cast(month(order_date) as integer) as order_month from shop_orders),
silver_order_items as (select *, cast(cast(quantity as decimal(10,0)) * price_at_purchase as decimal(23,2)) as line_total from order_lines),
silver_payments as (select cast(payment_id as varchar) as payment_id, order_id, payment_method, amount, payment_status, payment_date from payments)
select 'silver_customers' as table_name, 'customer_id' as column_name, count(*) filter (where customer_id is null)::bigint as null_count from silver_customers
union all select 'silver_customers' as table_name, 'name' as column_name, count(*) filter (where name is null)::bigint as null_count from silver_customers
union all select 'silver_customers' as table_name, 'email' as column_name, count(*) filter (where email is null)::bigint as null_count from silver_customers
union all select 'silver_customers' as table_name, 'city' as column_name, count(*) filter (where city is null)::bigint as null_count from silver_customers
union all select 'silver_customers' as table_name, 'state' as column_name, count(*) filter (where state is null)::bigint as null_count from silver_customers
union all select 'silver_customers' as table_name, 'registration_date' as column_name, count(*) filter (where registration_date is null)::bigint as null_count from silver_customers
union all select 'silver_customers' as table_name, 'email_domain' as column_name, count(*) filter (where email_domain is null)::bigint as null_count from silver_customers
union all select 'silver_customers' as table_name, 'registration_year' as column_name, count(*) filter (where registration_year is null)::bigint as null_count from silver_customers
union all select 'silver_categories' as table_name, 'category_id' as column_name, count(*) filter (where category_id is null)::bigint as null_count from silver_categories
union all select 'silver_categories' as table_name, 'category_name' as column_name, count(*) filter (where category_name is null)::bigint as null_count from silver_categories
union all select 'silver_products' as table_name, 'product_id' as column_name, count(*) filter (where product_id is null)::bigint as null_count from silver_products
union all select 'silver_products' as table_name, 'product_name' as column_name, count(*) filter (where product_name is null)::bigint as null_count from silver_products
union all select 'silver_products' as table_name, 'category_id' as column_name, count(*) filter (where category_id is null)::bigint as null_count from silver_products
union all select 'silver_products' as table_name, 'seller_id' as column_name, count(*) filter (where seller_id is null)::bigint as null_count from silver_products
union all select 'silver_products' as table_name, 'price' as column_name, count(*) filter (where price is null)::bigint as null_count from silver_products
union all select 'silver_products' as table_name, 'stock_quantity' as column_name, count(*) filter (where stock_quantity is null)::bigint as null_count from silver_products
union all select 'silver_products' as table_name, 'stock_status' as column_name, count(*) filter (where stock_status is null)::bigint as null_count from silver_products
union all select 'silver_sellers' as table_name, 'seller_id' as column_name, count(*) filter (where seller_id is null)::bigint as null_count from silver_sellers
union all select 'silver_sellers' as table_name, 'seller_name' as column_name, count(*) filter (where seller_name is null)::bigint as null_count from silver_sellers
union all select 'silver_sellers' as table_name, 'city' as column_name, count(*) filter (where city is null)::bigint as null_count from silver_sellers
union all select 'silver_sellers' as table_name, 'rating' as column_name, count(*) filter (where rating is null)::bigint as null_count from silver_sellers
union all select 'silver_sellers' as table_name, 'joining_date' as column_name, count(*) filter (where joining_date is null)::bigint as null_count from silver_sellers
union all select 'silver_orders' as table_name, 'order_id' as column_name, count(*) filter (where order_id is null)::bigint as null_count from silver_orders
union all select 'silver_orders' as table_name, 'customer_id' as column_name, count(*) filter (where customer_id is null)::bigint as null_count from silver_orders
union all select 'silver_orders' as table_name, 'order_date' as column_name, count(*) filter (where order_date is null)::bigint as null_count from silver_orders
union all select 'silver_orders' as table_name, 'order_status' as column_name, count(*) filter (where order_status is null)::bigint as null_count from silver_orders
union all select 'silver_orders' as table_name, 'is_completed' as column_name, count(*) filter (where is_completed is null)::bigint as null_count from silver_orders
union all select 'silver_orders' as table_name, 'order_year' as column_name, count(*) filter (where order_year is null)::bigint as null_count from silver_orders
union all select 'silver_orders' as table_name, 'order_month' as column_name, count(*) filter (where order_month is null)::bigint as null_count from silver_orders
union all select 'silver_order_items' as table_name, 'order_id' as column_name, count(*) filter (where order_id is null)::bigint as null_count from silver_order_items
union all select 'silver_order_items' as table_name, 'product_id' as column_name, count(*) filter (where product_id is null)::bigint as null_count from silver_order_items
union all select 'silver_order_items' as table_name, 'quantity' as column_name, count(*) filter (where quantity is null)::bigint as null_count from silver_order_items
union all select 'silver_order_items' as table_name, 'price_at_purchase' as column_name, count(*) filter (where price_at_purchase is null)::bigint as null_count from silver_order_items
union all select 'silver_order_items' as table_name, 'line_total' as column_name, count(*) filter (where line_total is null)::bigint as null_count from silver_order_items
union all select 'silver_payments' as table_name, 'payment_id' as column_name, count(*) filter (where payment_id is null)::bigint as null_count from silver_payments
union all select 'silver_payments' as table_name, 'order_id' as column_name, count(*) filter (where order_id is null)::bigint as null_count from silver_payments
union all select 'silver_payments' as table_name, 'payment_method' as column_name, count(*) filter (where payment_method is null)::bigint as null_count from silver_payments
union all select 'silver_payments' as table_name, 'amount' as column_name, count(*) filter (where amount is null)::bigint as null_count from silver_payments
union all select 'silver_payments' as table_name, 'payment_status' as column_name, count(*) filter (where payment_status is null)::bigint as null_count from silver_payments
union all select 'silver_payments' as table_name, 'payment_date' as column_name, count(*) filter (where payment_date is null)::bigint as null_count from silver_payments
