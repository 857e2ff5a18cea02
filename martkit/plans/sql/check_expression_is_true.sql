-- successful staged payments with a non-positive amount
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
