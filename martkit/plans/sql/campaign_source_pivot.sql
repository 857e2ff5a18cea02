-- daily views per campaign source found, zero where a source had none
with v as (
    select distinct view_id, cast(viewed_at as date) as view_date,
           case when strpos(page_url, 'utm_source=') > 0 then nullif(split_part(substr(page_url, strpos(page_url, 'utm_source=') + length('utm_source=')), '&', 1), '') end as utm_source
    from page_views
)
select d.view_date, s.utm_source, count(v.view_id) as n_views
from (select distinct view_date from v) d
cross join (select distinct utm_source from v where utm_source is not null) s
left join v on v.view_date = d.view_date and v.utm_source = s.utm_source
group by 1, 2
