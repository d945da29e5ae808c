select *, case when state = 'Delhi' then 'Delhi Customer' else 'Other Customer' end as state_label from customers
