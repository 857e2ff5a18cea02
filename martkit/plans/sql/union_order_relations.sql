-- order source and change feed by column name
select 'shop_orders' as _source_relation, id, user_id, order_date, status,
       cast(null as bigint) as change_id, cast(null as varchar) as op, cast(null as timestamp) as changed_at
from shop_orders
union all
select 'order_changes', id, user_id, order_date, status, change_id, op, changed_at from order_changes
