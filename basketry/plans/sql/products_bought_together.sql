with baskets as (select distinct order_id, product_id from order_lines where product_id is not null),
sold as (select product_id, count(*) as orders from baskets group by product_id),
pairs as (select a.product_id as product_a, b.product_id as product_b, count(*) as orders_together
  from baskets a join baskets b on a.order_id = b.order_id and a.product_id < b.product_id group by all)
select product_a, product_b, orders_together, a.orders as orders_a, b.orders as orders_b,
  orders_together::double * (select count(distinct order_id) from baskets) / (a.orders::double * b.orders) as lift
from pairs join sold a on a.product_id = product_a join sold b on b.product_id = product_b
