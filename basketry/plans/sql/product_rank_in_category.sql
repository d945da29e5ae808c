with r as (
  select c.category_name, p.product_name,
    cast(sum(cast(l.quantity as decimal(10,0)) * l.price_at_purchase) as decimal(38,2)) as revenue
  from order_lines l join products p on l.product_id = p.product_id join categories c on p.category_id = c.category_id
  group by c.category_name, p.product_name),
ranked as (select category_name, product_name, revenue,
  cast(rank() over (partition by category_name order by revenue desc nulls last) as integer) as rank from r)
select * from ranked
