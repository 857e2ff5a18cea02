-- sessions of known customers per landing host, with entry and exit paths
with u as (
select view_id, customer_id, viewed_at,
       split_part(split_part(replace(replace(replace(page_url, 'android-app://', ''), 'http://', ''), 'https://', ''), '/', 1), '?', 1) as url_host,
       split_part(case when strpos(replace(replace(page_url, 'http://', ''), 'https://', ''), '/') > 0 then substr(replace(replace(page_url, 'http://', ''), 'https://', ''), strpos(replace(replace(page_url, 'http://', ''), 'https://', ''), '/') + 1)
                       when strpos(replace(replace(page_url, 'http://', ''), 'https://', ''), '?') > 0 then ''
                       else replace(replace(page_url, 'http://', ''), 'https://', '') end, '?', 1) as url_path
from page_views
    where customer_id is not null
    qualify row_number() over (partition by view_id order by viewed_at) = 1
),
g as (
    select *, case when viewed_at <= lag(viewed_at) over w + interval 30 minute then 0 else 1 end as new_session
    from u window w as (partition by customer_id, url_host order by viewed_at, view_id)
),
s as (select *, sum(new_session) over (partition by customer_id, url_host order by viewed_at, view_id rows unbounded preceding) as sid from g)
select customer_id, url_host, min(viewed_at) as session_start, max(viewed_at) as session_end, count(*) as n_views,
       first(url_path order by viewed_at, view_id) as entry_path, last(url_path order by viewed_at, view_id) as exit_path
from s group by customer_id, url_host, sid
