select name, city, state from customers
