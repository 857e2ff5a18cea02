-- staged orders in the production target: every row, renamed
select id as order_id, user_id as customer_id, order_date, status from shop_orders
