-- (order, row count) pairs that differ between the order fact and staged payments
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
