-- the column-limited merge target rebuilt from the source as of 2025-01-16 00:00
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
),
src as (
    select id, user_id, order_date, status from (
        select * from order_changes where changed_at <= timestamp '2025-01-16 00:00:00'
        qualify row_number() over (partition by id order by change_id desc) = 1
    ) where lower(op) <> 'delete'
)
select s.id as order_id, s.user_id as customer_id, s.order_date, s.status,
       cast(coalesce(p.amount, 0) as decimal(30,2)) as amount,
       timestamp '2025-01-16 00:00:00' as updated_at
from src s left join paid p on s.id = p.order_id
