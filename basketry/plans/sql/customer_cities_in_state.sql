select name, city from customers where state = 'Delhi'
