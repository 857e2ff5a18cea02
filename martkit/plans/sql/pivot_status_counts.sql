-- orders per year, one count per accepted status
select cast(year(order_date) as integer) as order_year,
       sum(case when status = 'completed' then 1 else 0 end) as completed,
       sum(case when status = 'shipped' then 1 else 0 end) as shipped,
       sum(case when status = 'placed' then 1 else 0 end) as placed,
       sum(case when status = 'returned' then 1 else 0 end) as returned,
       sum(case when status = 'return_pending' then 1 else 0 end) as return_pending
from shop_orders group by 1
