select *, cast(cast(quantity as decimal(10,0)) * price_at_purchase as decimal(23,2)) as line_total from order_lines where quantity <= 0 or price_at_purchase <= 0
