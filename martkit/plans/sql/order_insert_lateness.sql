-- orders per day count between order date and first insert commit, with cumulative share
with ins as (
    select id, min(changed_at) as inserted_at, arg_min(order_date, change_id) as order_date
    from order_changes where lower(op) = 'insert' group by id
),
c as (
    select datediff('day', order_date, cast(inserted_at as date)) as lateness_days, count(*) as n_orders
    from ins group by 1
)
select lateness_days, n_orders,
       case when lateness_days is not null then
            sum(case when lateness_days is not null then n_orders else 0 end)
                over (order by lateness_days nulls last rows between unbounded preceding and current row)
            / sum(n_orders) over () end as share_within
from c
