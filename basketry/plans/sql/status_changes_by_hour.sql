select date_trunc('hour', changed_at) as hour, order_status, count(*) as changes, count(*) filter (where order_id is null) as new_orders
from (select distinct * from order_changes) group by 1, 2
