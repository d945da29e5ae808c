select distinct payment_method from payments
