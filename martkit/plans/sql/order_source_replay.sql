-- order source as of 2025-01-16 00:00 from the change feed
select id, user_id, order_date, status from (
    select * from order_changes where changed_at <= timestamp '2025-01-16 00:00:00'
    qualify row_number() over (partition by id order by change_id desc) = 1
) where lower(op) <> 'delete'
