select order_id, product_id, count(*)::bigint as occurrences from order_lines group by order_id, product_id having count(*) > 1
