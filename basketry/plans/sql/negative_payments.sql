select * from payments where amount < 0
