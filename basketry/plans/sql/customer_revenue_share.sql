with earned as (select cu.customer_id, cu.name, cast(sum(cast(l.quantity as decimal(10,0)) * l.price_at_purchase) as decimal(38,2)) as total_revenue
  from customers cu join shop_orders o on cu.customer_id = o.customer_id join order_lines l on o.order_id = l.order_id group by 1, 2),
positive as (select *, sum(total_revenue) over (order by total_revenue desc) as upto, sum(total_revenue) over () as whole,
    sum(total_revenue) over (partition by total_revenue) as alike from earned where total_revenue > 0)
select customer_id, name, total_revenue, cast(upto as double) / cast(whole as double) * 100 as cumulative_pct,
  case when (upto - alike) * 100 < whole * 80 then 'A' when (upto - alike) * 100 < whole * 95 then 'B' else 'C' end as revenue_class from positive
union all select customer_id, name, total_revenue, 100.0::double, 'C' from earned where total_revenue is null or total_revenue <= 0
