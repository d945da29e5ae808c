with placed as (select distinct order_id, customer_id, order_date from shop_orders where customer_id is not null),
paid as (select l.order_id, sum(cast(l.quantity as decimal(10,0)) * l.price_at_purchase) as revenue from order_lines l group by l.order_id),
totals as (select customer_id, max(order_date) as last_order_date, count(*) as orders, cast(sum(revenue) as decimal(38,2)) as revenue
  from placed left join paid using (order_id) group by customer_id)
select *,
  cast(1 + 5 * (rank() over (order by last_order_date nulls first) - 1) // count(*) over () as integer) as recency_score,
  cast(1 + 5 * (rank() over (order by orders nulls first) - 1) // count(*) over () as integer) as frequency_score,
  cast(1 + 5 * (rank() over (order by revenue nulls first) - 1) // count(*) over () as integer) as monetary_score
from totals
