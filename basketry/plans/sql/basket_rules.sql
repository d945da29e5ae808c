with recursive lines as (select distinct order_id, product_id from order_lines where order_id is not null and product_id is not null),
bought as (select order_id, [product_id] as products, product_id as last from lines
  union all select b.order_id, list_append(b.products, l.product_id), l.product_id
  from bought b join lines l on l.order_id = b.order_id and l.product_id > b.last),
sets as (select products, count(*) as orders from bought group by products having count(*) >= 5),
rules as (select products, orders, unnest(products) as product_id from sets where len(products) > 1),
parts as (select list_filter(products, lambda p: p <> product_id) as given, product_id, orders from rules)
select given, product_id, parts.orders, g.orders as given_orders, parts.orders / g.orders as confidence,
  parts.orders / g.orders * (select count(distinct order_id) from lines) / s.orders as lift
from parts join sets g on g.products = given join sets s on s.products = [product_id]
