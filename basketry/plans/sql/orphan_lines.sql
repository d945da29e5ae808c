select l.order_id, l.product_id, l.quantity, l.price_at_purchase from order_lines l
where not exists (select 1 from products p where p.product_id = l.product_id)
