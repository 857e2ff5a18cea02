-- staged customers: key renamed, names byte for byte
select id as customer_id, first_name, last_name from shop_customers
