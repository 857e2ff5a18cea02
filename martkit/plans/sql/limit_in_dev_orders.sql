-- staged orders of a development build on 2024-10-31: the last 30 days
select id as order_id, user_id as customer_id, order_date, status from shop_orders
where order_date >= date '2024-10-01'
