-- customers whose first name is empty after trimming spaces
select id, first_name from shop_customers where trim(first_name, ' ') = ''
