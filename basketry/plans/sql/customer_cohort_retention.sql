with placed as (select distinct customer_id, date_trunc('month', order_date) as month from shop_orders where customer_id is not null and order_date is not null),
firsts as (select customer_id, min(month) as cohort_month from placed group by customer_id),
sizes as (select cohort_month, count(*) as cohort_size from firsts group by cohort_month)
select cast(f.cohort_month as date) as cohort_month, cast(datediff('month', f.cohort_month, p.month) as integer) as months_since,
  any_value(s.cohort_size) as cohort_size, count(*) as active_customers, count(*) / any_value(s.cohort_size) * 100 as retention_pct
from placed p join firsts f using (customer_id) join sizes s on s.cohort_month = f.cohort_month group by f.cohort_month, p.month
