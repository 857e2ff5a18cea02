-- distinct views and known customers per event-time hour
select date_trunc('hour', viewed_at) as window_start, count(distinct view_id) as n_views,
       count(distinct customer_id) as n_customers
from page_views group by 1
