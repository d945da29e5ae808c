select * from customers where state = 'Delhi'
