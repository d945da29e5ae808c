select *, cast(case when order_status = 'Delivered' then 1 else 0 end as integer) as is_completed,
  cast(year(order_date) as integer) as order_year, cast(month(order_date) as integer) as order_month from shop_orders
