-- type 2 history: a version opens whenever a customer's names differ from the last extract holding the key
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
)
select customer_id, first_name, last_name, valid_from, valid_to,
       md5(cast(customer_id as varchar) || '-' || cast(valid_from as varchar)) as scd_id
from history
