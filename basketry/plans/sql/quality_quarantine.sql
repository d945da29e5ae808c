with tagged as (
  select 'customers' as table_name, concat_ws(',', case when copy > 1 then 'repeated_row' end) as reasons
  from (select *, row_number() over (partition by customer_id, name, email, city, state, registration_date) as copy from customers)
  union all
  select 'categories' as table_name, concat_ws(',', case when copy > 1 then 'repeated_row' end) as reasons
  from (select *, row_number() over (partition by category_id, category_name) as copy from categories)
  union all
  select 'products' as table_name, concat_ws(',', case when price <= 0 or stock_quantity < 0 then 'invalid_product' end, case when copy > 1 then 'repeated_row' end) as reasons
  from (select *, row_number() over (partition by product_id, product_name, category_id, seller_id, price, stock_quantity) as copy from products)
  union all
  select 'sellers' as table_name, concat_ws(',', case when not rating between 1 and 5 then 'invalid_rating' end, case when copy > 1 then 'repeated_row' end) as reasons
  from (select *, row_number() over (partition by seller_id, seller_name, city, rating, joining_date) as copy from sellers)
  union all
  select 'shop_orders' as table_name, concat_ws(',', case when copy > 1 then 'repeated_row' end) as reasons
  from (select *, row_number() over (partition by order_id, customer_id, order_date, order_status) as copy from shop_orders)
  union all
  select 'order_lines' as table_name, concat_ws(',', case when quantity <= 0 or price_at_purchase <= 0 then 'invalid_line' end,
    case when product_id is null or product_id not in (select product_id from products) then 'orphan_line' end, case when copy > 1 then 'repeated_row' end) as reasons
  from (select *, row_number() over (partition by order_id, product_id, quantity, price_at_purchase) as copy from order_lines)
  union all
  select 'payments' as table_name, concat_ws(',', case when amount < 0 then 'negative_payment' end, case when copy > 1 then 'repeated_row' end) as reasons
  from (select *, row_number() over (partition by payment_id, order_id, payment_method, amount, payment_status, payment_date) as copy from payments))
select table_name, reasons, count(*) as row_count from tagged group by table_name, reasons
