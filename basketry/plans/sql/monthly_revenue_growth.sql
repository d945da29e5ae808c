with m as (select cast(year(o.order_date) as integer) as order_year, cast(month(o.order_date) as integer) as order_month,
  cast(sum(cast(l.quantity as decimal(10,0)) * l.price_at_purchase) as decimal(38,2)) as total_revenue
from shop_orders o join order_lines l on o.order_id = l.order_id 
group by 1, 2),
g as (select order_year as year, order_month as month, total_revenue as revenue,
  case when order_year is null then null else lag(total_revenue) over (partition by order_year order by order_month) end as prev_month_revenue from m)
select year, month, revenue, cast(prev_month_revenue as decimal(38,2)) as prev_month_revenue,
  cast(revenue - prev_month_revenue as double) / nullif(cast(prev_month_revenue as double), 0) * 100 as growth_percentage
from g order by year nulls first, month nulls first
