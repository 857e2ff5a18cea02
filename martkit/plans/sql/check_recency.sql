-- hosts whose newest view is older than three days before 2025-01-15
select split_part(split_part(replace(replace(replace(page_url, 'android-app://', ''), 'http://', ''), 'https://', ''), '/', 1), '?', 1) as url_host, max(viewed_at) as most_recent,
       timestamp '2025-01-12 00:00:00' as threshold
from page_views group by 1 having max(viewed_at) < timestamp '2025-01-12 00:00:00'
