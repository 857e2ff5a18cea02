-- nearest store open on the view's date, by brute force over all pairs
with v as (
    select * from page_views where geo_lat is not null and geo_lon is not null
    qualify row_number() over (partition by view_id order by viewed_at) = 1
),
pairs as (
    select v.view_id, s.store_id,
           2 * 3961 * asin(least(sqrt(pow(sin(radians(s.latitude - v.geo_lat) / 2), 2) + cos(radians(v.geo_lat)) * cos(radians(s.latitude)) * pow(sin(radians(s.longitude - v.geo_lon) / 2), 2)), 1)) * 1.60934 as distance_km
    from v join shop_locations s
      on s.latitude is not null and s.longitude is not null
     and s.opened_on <= cast(v.viewed_at as date)
     and (s.closed_on is null or cast(v.viewed_at as date) < s.closed_on)
)
select view_id, store_id, distance_km from pairs
qualify row_number() over (partition by view_id order by distance_km, store_id) = 1
