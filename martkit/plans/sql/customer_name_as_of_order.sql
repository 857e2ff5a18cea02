-- each replayed order with its customer's name valid when the order was inserted
with x as (select distinct extract_no, extracted_at, id, first_name, last_name from customer_extracts),
c as (
    select *, lag(extract_no) over w as prev_no, lag(first_name) over w as prev_first, lag(last_name) over w as prev_last
    from x window w as (partition by id order by extract_no)
),
v as (
    select id as customer_id, first_name, last_name, extracted_at as valid_from from c
    where prev_no is null or prev_first is distinct from first_name or prev_last is distinct from last_name
),
history as (
    select customer_id, first_name, last_name, valid_from,
           lead(valid_from) over (partition by customer_id order by valid_from) as valid_to
    from v
),
src as (
    select id, user_id from (
        select * from order_changes where changed_at <= timestamp '2025-01-16 00:00:00'
        qualify row_number() over (partition by id order by change_id desc) = 1
    ) where lower(op) <> 'delete'
),
ins as (
    select id, min(changed_at) as inserted_at from order_changes
    where lower(op) = 'insert' and changed_at <= timestamp '2025-01-16 00:00:00' group by id
)
select s.id as order_id, s.user_id as customer_id, h.first_name, h.last_name
from src s left join ins i on s.id = i.id
left join history h on h.customer_id = s.user_id and h.valid_from <= i.inserted_at
     and (h.valid_to is null or i.inserted_at < h.valid_to)
