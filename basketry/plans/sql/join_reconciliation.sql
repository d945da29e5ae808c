with b as (select count(*)::bigint n from order_lines),
a as (select count(*)::bigint n from order_lines l join products p on l.product_id = p.product_id)
select b.n as rows_before, a.n as rows_after, b.n - a.n as difference from b, a
