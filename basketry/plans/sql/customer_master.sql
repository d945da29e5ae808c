SELECT customer_id, name, email, city, state, registration_date, count(*) OVER (PARTITION BY customer_id) AS versions
FROM (SELECT DISTINCT * FROM customers)
QUALIFY row_number() OVER (
  PARTITION BY customer_id
  ORDER BY registration_date DESC NULLS LAST, name DESC NULLS LAST, email DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST
) = 1
