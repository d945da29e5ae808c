with ch as (select distinct * from order_changes),
m as (select coalesce(max(order_id), 0) as m from shop_orders),
keyless as (select change_id, (select m from m) + row_number() over (order by change_id) as order_id,
  customer_id, order_date, order_status, changed_at from ch where order_id is null),
keyed as (select change_id, order_id, customer_id, order_date, order_status, changed_at from ch where order_id is not null
  union all select * from keyless),
latest as (select * from (select *, row_number() over (partition by order_id order by changed_at desc, change_id desc) as rn from keyed) where rn = 1),
merged as (
  select o.order_id,
    case when l.order_id is null then o.customer_id else l.customer_id end as customer_id,
    case when l.order_id is null then o.order_date else l.order_date end as order_date,
    case when l.order_id is null then o.order_status else l.order_status end as order_status
  from shop_orders o left join latest l on o.order_id = l.order_id
  union all
  select l.order_id, l.customer_id, l.order_date, l.order_status from latest l
  where not exists (select 1 from shop_orders o where o.order_id = l.order_id)),
silver_merged as (select *, cast(case when order_status = 'Delivered' then 1 else 0 end as integer) as is_completed,
  cast(year(order_date) as integer) as order_year, cast(month(order_date) as integer) as order_month from merged),
counts as (select 'bronze' as layer, 'bronze_customers' as table_name, count(*)::bigint as row_count from customers
union all select 'bronze' as layer, 'bronze_categories' as table_name, count(*)::bigint as row_count from categories
union all select 'bronze' as layer, 'bronze_products' as table_name, count(*)::bigint as row_count from products
union all select 'bronze' as layer, 'bronze_sellers' as table_name, count(*)::bigint as row_count from sellers
union all select 'bronze' as layer, 'bronze_orders' as table_name, count(*)::bigint as row_count from shop_orders
union all select 'bronze' as layer, 'bronze_order_items' as table_name, count(*)::bigint as row_count from order_lines
union all select 'bronze' as layer, 'bronze_payments' as table_name, count(*)::bigint as row_count from payments
union all select 'silver', 'silver_customers', count(*)::bigint from customers
union all select 'silver', 'silver_categories', count(*)::bigint from categories
union all select 'silver', 'silver_products', count(*)::bigint from products
union all select 'silver', 'silver_sellers', count(*)::bigint from sellers
union all select 'silver', 'silver_orders', count(*)::bigint from merged
union all select 'silver', 'silver_order_items', count(*)::bigint from order_lines
union all select 'silver', 'silver_payments', count(*)::bigint from payments
union all select 'gold', 'gold_category_revenue', count(distinct c.category_name)::bigint from order_lines l join products p on l.product_id = p.product_id join categories c on p.category_id = c.category_id
union all select 'gold', 'gold_customer_orders_details', count(*)::bigint from customers cu join shop_orders o on cu.customer_id = o.customer_id join order_lines l on o.order_id = l.order_id join products p on l.product_id = p.product_id join categories c on p.category_id = c.category_id)
select * from counts
