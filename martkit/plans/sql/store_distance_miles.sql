-- distance from each view's visitor to the first store
with s as (select latitude as lat2, longitude as lon2 from shop_locations order by store_id limit 1),
d as (select v.view_id, v.geo_lat, v.geo_lon, 2 * 3961 * asin(least(sqrt(pow(sin(radians(s.lat2 - v.geo_lat) / 2), 2) + cos(radians(v.geo_lat)) * cos(radians(s.lat2)) * pow(sin(radians(s.lon2 - v.geo_lon) / 2), 2)), 1)) as mi from page_views v, s)
select view_id, case when geo_lat is null or geo_lon is null then null else mi end as distance_mi,
       case when geo_lat is null or geo_lon is null then null else mi * 1.60934 end as distance_km
from d
