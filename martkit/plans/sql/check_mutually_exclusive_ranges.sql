-- history versions overlapping the next version of the same customer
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
r as (
    select customer_id, valid_from, valid_from as lo, coalesce(valid_to, timestamp '9999-12-31 00:00:00') as hi,
           lead(valid_from) over (partition by customer_id order by valid_from, coalesce(valid_to, timestamp '9999-12-31 00:00:00')) as next_lo
    from history
)
select customer_id, valid_from from r
where not (coalesce(lo < hi, false) and (next_lo is null or coalesce(hi <= next_lo, false)))
