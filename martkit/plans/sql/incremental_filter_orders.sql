-- staged orders after the target's latest date minus three days (strict)
select id as order_id, user_id as customer_id, order_date, status from shop_orders
where order_date > (select max(order_date) from shop_orders where order_date <= date '2024-06-30') - interval 3 day
