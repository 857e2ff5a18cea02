-- page views with URL host and path
select view_id, page_url,
       split_part(split_part(replace(replace(replace(page_url, 'android-app://', ''), 'http://', ''), 'https://', ''), '/', 1), '?', 1) as url_host,
       split_part(case when strpos(replace(replace(page_url, 'http://', ''), 'https://', ''), '/') > 0 then substr(replace(replace(page_url, 'http://', ''), 'https://', ''), strpos(replace(replace(page_url, 'http://', ''), 'https://', ''), '/') + 1)
                       when strpos(replace(replace(page_url, 'http://', ''), 'https://', ''), '?') > 0 then ''
                       else replace(replace(page_url, 'http://', ''), 'https://', '') end, '?', 1) as url_path
from page_views
