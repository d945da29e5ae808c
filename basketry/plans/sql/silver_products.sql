select *, case when stock_quantity > 0 then 'in_stock' else 'out_of_stock' end as stock_status from products
