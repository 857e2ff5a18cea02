-- forbidden payment methods present
select distinct paymentmethod as value_field from payments where paymentmethod in ('paypal', 'store_credit')
