select count(*) filter (where customer_id is null)::bigint as null_customer_id,
  count(*) filter (where name is null)::bigint as null_name, count(*) filter (where email is null)::bigint as null_email,
  count(*) filter (where city is null)::bigint as null_city, count(*) filter (where state is null)::bigint as null_state,
  count(*) filter (where registration_date is null)::bigint as null_registration_date from customers
