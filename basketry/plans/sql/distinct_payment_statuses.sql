select distinct payment_status from payments
