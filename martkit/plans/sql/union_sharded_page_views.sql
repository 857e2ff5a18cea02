-- page views with the name of their daily shard
select 'page_views_' || strftime(viewed_at, '%Y%m%d') as _source_relation, * from page_views
