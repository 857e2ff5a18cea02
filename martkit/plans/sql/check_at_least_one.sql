-- hosts whose views never carry a customer
select split_part(split_part(replace(replace(replace(page_url, 'android-app://', ''), 'http://', ''), 'https://', ''), '/', 1), '?', 1) as url_host, count(customer_id) as n_values from page_views group by 1 having count(customer_id) = 0
