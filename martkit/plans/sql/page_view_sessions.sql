-- sessions of known customers split by more than 30 minutes of inactivity
with v as (
    select * from page_views where customer_id is not null
    qualify row_number() over (partition by view_id order by viewed_at) = 1
),
g as (
    select customer_id, viewed_at,
           case when lag(viewed_at) over w is null or viewed_at > lag(viewed_at) over w + interval 30 minute
                then 1 else 0 end as new_session
    from v window w as (partition by customer_id order by viewed_at)
),
s as (select *, sum(new_session) over (partition by customer_id order by viewed_at rows unbounded preceding) as sid from g)
select customer_id, min(viewed_at) as session_start, max(viewed_at) as session_end, count(*) as n_views
from s group by customer_id, sid
