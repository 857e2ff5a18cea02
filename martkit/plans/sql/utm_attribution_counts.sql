-- page views per combination of campaign parameters
select case when strpos(page_url, 'utm_source=') > 0 then nullif(split_part(substr(page_url, strpos(page_url, 'utm_source=') + length('utm_source=')), '&', 1), '') end as utm_source,
       case when strpos(page_url, 'utm_medium=') > 0 then nullif(split_part(substr(page_url, strpos(page_url, 'utm_medium=') + length('utm_medium=')), '&', 1), '') end as utm_medium,
       case when strpos(page_url, 'utm_campaign=') > 0 then nullif(split_part(substr(page_url, strpos(page_url, 'utm_campaign=') + length('utm_campaign=')), '&', 1), '') end as utm_campaign,
       count(*) as n_views
from page_views group by 1, 2, 3
