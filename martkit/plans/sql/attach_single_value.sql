-- staged orders with the latest placed order date attached
select id as order_id, user_id as customer_id, order_date, status,
       (select max(order_date) from shop_orders where status = 'placed') as latest_placed_date
from shop_orders
