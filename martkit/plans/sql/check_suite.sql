-- failures and status of the twenty configured checks
select check_name, failures, case when failures = 0 then 'pass' else severity end as status from (
select 'check_unique' as check_name, cast(count(*) as bigint) as failures, 'error' as severity from (
    select id as unique_field, count(*) as n_records from payments where id is not null group by id having count(*) > 1
)
union all
select 'check_not_null' as check_name, cast(count(*) as bigint) as failures, 'error' as severity from (
    select * from payments where orderid is null
)
union all
select 'check_accepted_values' as check_name, cast(count(*) as bigint) as failures, 'error' as severity from (
    select status as value_field, count(*) as n_records from shop_orders
    where status is not null and status not in ('completed', 'shipped', 'placed', 'returned', 'return_pending')
    group by status
)
union all
select 'check_relationships' as check_name, cast(count(*) as bigint) as failures, 'error' as severity from (
    select o.user_id as from_field from shop_orders o
    where o.user_id is not null and not exists (select 1 from shop_customers c where c.id = o.user_id)
)
union all
select 'check_equal_rowcount' as check_name, cast(coalesce(sum(coalesce(diff_count, 0)), 0) as bigint) as failures, 'error' as severity from (
    with stg_payments as (
        select * from (
            select id as payment_id, orderid as order_id, paymentmethod as payment_method, status,
                   cast(cast(amount as decimal(20,0)) * 0.01 as decimal(20,2)) as amount,
                   created as created_at
            from payments
            qualify row_number() over (
                partition by id order by batched_at desc nulls last, amount desc nulls last, status desc nulls last) = 1
        ) where created_at > timestamp '1900-01-01 00:00:00'
    ), paid as (
        select order_id, cast(sum(case when status = 'success' then amount end) as decimal(30,2)) as amount
        from stg_payments group by order_id
    ), order_status_fact as (
        select o.id as order_id, o.user_id as customer_id, o.order_date, o.status,
               cast(coalesce(p.amount, 0) as decimal(30,2)) as amount
        from shop_orders o left join paid p on o.id = p.order_id
    ), fct_orders as (
        select order_id, customer_id, order_date, amount from order_status_fact
        where order_date > date '1900-01-01'
    ),
    a as (select status, count(*) as n from shop_orders group by status),
    b as (
        select s.status, count(*) as n from fct_orders f left join shop_orders s on f.order_id = s.id group by s.status
    )
    select a.status as status_a, b.status as status_b, a.n as count_a, b.n as count_b, abs(a.n - b.n) as diff_count
    from a full join b on a.status = b.status
)
union all
select 'check_fewer_rows_than' as check_name, cast(coalesce(sum(row_count_delta), 0) as bigint) as failures, 'error' as severity from (
    with stg_payments as (
        select * from (
            select id as payment_id, orderid as order_id, paymentmethod as payment_method, status,
                   cast(cast(amount as decimal(20,0)) * 0.01 as decimal(20,2)) as amount,
                   created as created_at
            from payments
            qualify row_number() over (
                partition by id order by batched_at desc nulls last, amount desc nulls last, status desc nulls last) = 1
        ) where created_at > timestamp '1900-01-01 00:00:00'
    ), paid as (
        select order_id, cast(sum(case when status = 'success' then amount end) as decimal(30,2)) as amount
        from stg_payments group by order_id
    ), order_status_fact as (
        select o.id as order_id, o.user_id as customer_id, o.order_date, o.status,
               cast(coalesce(p.amount, 0) as decimal(30,2)) as amount
        from shop_orders o left join paid p on o.id = p.order_id
    ), fct_orders as (
        select order_id, customer_id, order_date, amount from order_status_fact
        where order_date > date '1900-01-01'
    ),
    n as (select (select count(*) from fct_orders) as a, (select count(*) from shop_orders) as b)
    select a as count_our_model, b as count_comparison_model,
           case when a > b then a - b when a = b then 1 else 0 end as row_count_delta
    from n
)
union all
select 'check_equality' as check_name, cast(count(*) + abs(count_if(which_diff = 'a_minus_b') - count_if(which_diff = 'b_minus_a')) as bigint) as failures, 'error' as severity from (
    with stg_payments as (
        select * from (
            select id as payment_id, orderid as order_id, paymentmethod as payment_method, status,
                   cast(cast(amount as decimal(20,0)) * 0.01 as decimal(20,2)) as amount,
                   created as created_at
            from payments
            qualify row_number() over (
                partition by id order by batched_at desc nulls last, amount desc nulls last, status desc nulls last) = 1
        ) where created_at > timestamp '1900-01-01 00:00:00'
    ), paid as (
        select order_id, cast(sum(case when status = 'success' then amount end) as decimal(30,2)) as amount
        from stg_payments group by order_id
    ), order_status_fact as (
        select o.id as order_id, o.user_id as customer_id, o.order_date, o.status,
               cast(coalesce(p.amount, 0) as decimal(30,2)) as amount
        from shop_orders o left join paid p on o.id = p.order_id
    ), fct_orders as (
        select order_id, customer_id, order_date, amount from order_status_fact
        where order_date > date '1900-01-01'
    ),
    a as (select order_id, customer_id, order_date, round(amount, 2) as amount from fct_orders),
    b as (select order_id, customer_id, order_date, round(amount, 2) as amount from order_status_fact)
    select *, 'a_minus_b' as which_diff from (select * from a except select * from b)
    union all
    select *, 'b_minus_a' as which_diff from (select * from b except select * from a)
)
union all
select 'check_expression_is_true' as check_name, cast(count(*) as bigint) as failures, 'error' as severity from (
    with stg_payments as (
        select * from (
            select id as payment_id, orderid as order_id, paymentmethod as payment_method, status,
                   cast(cast(amount as decimal(20,0)) * 0.01 as decimal(20,2)) as amount,
                   created as created_at
            from payments
            qualify row_number() over (
                partition by id order by batched_at desc nulls last, amount desc nulls last, status desc nulls last) = 1
        ) where created_at > timestamp '1900-01-01 00:00:00'
    )
    select * from stg_payments where not coalesce(status <> 'success' or amount > 0, true)
)
union all
select 'check_recency' as check_name, cast(count(*) as bigint) as failures, 'warn' as severity from (
    select split_part(split_part(replace(replace(replace(page_url, 'android-app://', ''), 'http://', ''), 'https://', ''), '/', 1), '?', 1) as url_host, max(viewed_at) as most_recent,
           timestamp '2025-01-12 00:00:00' as threshold
    from page_views group by 1 having max(viewed_at) < timestamp '2025-01-12 00:00:00'
)
union all
select 'check_at_least_one' as check_name, cast(count(*) as bigint) as failures, 'error' as severity from (
    select split_part(split_part(replace(replace(replace(page_url, 'android-app://', ''), 'http://', ''), 'https://', ''), '/', 1), '?', 1) as url_host, count(customer_id) as n_values from page_views group by 1 having count(customer_id) = 0
)
union all
select 'check_not_constant' as check_name, cast(count(*) as bigint) as failures, 'error' as severity from (
    with stg_payments as (
        select * from (
            select id as payment_id, orderid as order_id, paymentmethod as payment_method, status,
                   cast(cast(amount as decimal(20,0)) * 0.01 as decimal(20,2)) as amount,
                   created as created_at
            from payments
            qualify row_number() over (
                partition by id order by batched_at desc nulls last, amount desc nulls last, status desc nulls last) = 1
        ) where created_at > timestamp '1900-01-01 00:00:00'
    )
    select order_id, count(distinct payment_method) as n_distinct from stg_payments
    group by order_id having count(distinct payment_method) = 1
)
union all
select 'check_not_empty_string' as check_name, cast(count(*) as bigint) as failures, 'error' as severity from (
    select id, first_name from shop_customers where trim(first_name, ' ') = ''
)
union all
select 'check_cardinality_equality' as check_name, cast(count(*) as bigint) as failures, 'error' as severity from (
    with stg_payments as (
        select * from (
            select id as payment_id, orderid as order_id, paymentmethod as payment_method, status,
                   cast(cast(amount as decimal(20,0)) * 0.01 as decimal(20,2)) as amount,
                   created as created_at
            from payments
            qualify row_number() over (
                partition by id order by batched_at desc nulls last, amount desc nulls last, status desc nulls last) = 1
        ) where created_at > timestamp '1900-01-01 00:00:00'
    ), paid as (
        select order_id, cast(sum(case when status = 'success' then amount end) as decimal(30,2)) as amount
        from stg_payments group by order_id
    ), order_status_fact as (
        select o.id as order_id, o.user_id as customer_id, o.order_date, o.status,
               cast(coalesce(p.amount, 0) as decimal(30,2)) as amount
        from shop_orders o left join paid p on o.id = p.order_id
    ), fct_orders as (
        select order_id, customer_id, order_date, amount from order_status_fact
        where order_date > date '1900-01-01'
    ),
    a as (select order_id as value, count(*) as num_rows from fct_orders group by order_id),
    b as (select order_id as value, count(*) as num_rows from stg_payments group by order_id)
    select *, 'a_minus_b' as side from (select * from a except select * from b)
    union all
    select *, 'b_minus_a' as side from (select * from b except select * from a)
)
union all
select 'check_not_null_proportion' as check_name, cast(count(*) as bigint) as failures, 'warn' as severity from (
    select split_part(split_part(replace(replace(replace(page_url, 'android-app://', ''), 'http://', ''), 'https://', ''), '/', 1), '?', 1) as url_host, cast(count(geo_lat) as double) / count(*) as non_null_proportion
    from page_views group by 1
    having cast(count(geo_lat) as double) / count(*) < 0.75 or cast(count(geo_lat) as double) / count(*) > 1
)
union all
select 'check_not_accepted_values' as check_name, cast(count(*) as bigint) as failures, 'error' as severity from (
    select distinct paymentmethod as value_field from payments where paymentmethod in ('paypal', 'store_credit')
)
union all
select 'check_relationships_where' as check_name, cast(count(*) as bigint) as failures, 'error' as severity from (
    with stg_payments as (
        select * from (
            select id as payment_id, orderid as order_id, paymentmethod as payment_method, status,
                   cast(cast(amount as decimal(20,0)) * 0.01 as decimal(20,2)) as amount,
                   created as created_at
            from payments
            qualify row_number() over (
                partition by id order by batched_at desc nulls last, amount desc nulls last, status desc nulls last) = 1
        ) where created_at > timestamp '1900-01-01 00:00:00'
    ),
    known as (select id from shop_orders union select id from order_changes)
    select payment_id as id, order_id as from_field from stg_payments
    where status = 'success' and order_id is not null and order_id not in (select id from known where id is not null)
)
union all
select 'check_mutually_exclusive_ranges' as check_name, cast(count(*) as bigint) as failures, 'error' as severity from (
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
)
union all
select 'check_sequential_values' as check_name, cast(count(*) as bigint) as failures, 'error' as severity from (
    select id, extract_no, previous_extract_no from (
        select id, extract_no, lag(extract_no) over (partition by id order by extract_no) as previous_extract_no
        from customer_extracts
    ) where previous_extract_no is not null and extract_no <> previous_extract_no + 1
)
union all
select 'check_unique_combination' as check_name, cast(count(*) as bigint) as failures, 'error' as severity from (
    select extract_no, id, count(*) as n_records from customer_extracts group by extract_no, id having count(*) > 1
)
union all
select 'check_accepted_range' as check_name, cast(count(*) as bigint) as failures, 'error' as severity from (
    select * from payments where amount < 0 or amount > 10000000
)
)
