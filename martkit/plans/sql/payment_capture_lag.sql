-- payment captures per day count between creation and capture, with cumulative share
with c as (
    select datediff('day', cast(created as date), cast(batched_at as date)) as lag_days, count(*) as n_captures
    from (select id, batched_at, any_value(created) as created from payments group by 1, 2) group by 1
)
select lag_days, n_captures,
       case when lag_days is not null then
            sum(case when lag_days is not null then n_captures else 0 end)
                over (order by lag_days nulls last rows between unbounded preceding and current row)
            / sum(n_captures) over () end as share_within
from c
