-- hosts where under three quarters of views carry a latitude
select split_part(split_part(replace(replace(replace(page_url, 'android-app://', ''), 'http://', ''), 'https://', ''), '/', 1), '?', 1) as url_host, cast(count(geo_lat) as double) / count(*) as non_null_proportion
from page_views group by 1
having cast(count(geo_lat) as double) / count(*) < 0.75 or cast(count(geo_lat) as double) / count(*) > 1
