-- customers with exactly-empty names as NULL
select id, nullif(first_name, '') as first_name, nullif(last_name, '') as last_name from shop_customers
