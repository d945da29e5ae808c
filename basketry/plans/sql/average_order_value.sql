with per_order as (
  select o.order_id, sum(cast(l.quantity as decimal(10,0)) * l.price_at_purchase) as revenue
  from shop_orders o join order_lines l on o.order_id = l.order_id group by o.order_id)
select cast(sum(revenue) as double) / nullif(count(revenue), 0) as avg_revenue from per_order
