select *, string_split(email, '@')[2] as email_domain,
  cast(year(registration_date) as integer) as registration_year from customers
