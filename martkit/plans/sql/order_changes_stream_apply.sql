-- order source after every change of the feed
select id, user_id, order_date, status from (
    select * from order_changes
    qualify row_number() over (partition by id order by change_id desc) = 1
) where lower(op) <> 'delete'
