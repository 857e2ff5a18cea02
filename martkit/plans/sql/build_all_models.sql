-- row counts of every model of a production build
select 'stg_customers' as model, count(*) as row_count, 'view' as kind from (
    select id as customer_id, first_name, last_name from shop_customers
)
union all
select 'stg_orders' as model, count(*) as row_count, 'view' as kind from (
    select id as order_id, user_id as customer_id, order_date, status from shop_orders
)
union all
select 'stg_payments' as model, count(*) as row_count, 'table' as kind from (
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
    select * from stg_payments
)
union all
select 'fct_orders' as model, count(*) as row_count, 'table' as kind from (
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
    )
    select * from fct_orders
)
union all
select 'dim_customers' as model, count(*) as row_count, 'table' as kind from (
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
    per_customer as (
        select customer_id, min(order_date) as first_order_date, max(order_date) as most_recent_order_date,
               count(*) as number_of_orders, sum(amount) as lifetime_value
        from fct_orders group by customer_id
    )
    select c.id as customer_id, c.first_name, c.last_name, p.first_order_date, p.most_recent_order_date,
           coalesce(p.number_of_orders, 0) as number_of_orders,
           cast(coalesce(p.lifetime_value, 0) as decimal(30,2)) as lifetime_value
    from shop_customers c left join per_customer p on c.id = p.customer_id
)
union all
select 'order_status_fact' as model, count(*) as row_count, 'table' as kind from (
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
    )
    select * from order_status_fact
)
union all
select 'quarterly_revenue_trends' as model, count(*) as row_count, 'table' as kind from (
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
    )
    select cast(date_trunc('quarter', order_date) as date) as quarter, count(*) as total_orders,
           cast(sum(amount) as decimal(30,2)) as total_revenue, count(distinct customer_id) as unique_customers
    from order_status_fact where status = 'completed' and order_date is not null
    group by 1 order by 1
)
union all
select 'customer_history_snapshot', count(*), 'snapshot' from (
    select distinct id from customer_extracts
    where extract_no = (select max(extract_no) from customer_extracts)
)
