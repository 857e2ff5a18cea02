-- successful revenue per calendar day, zero on days without payments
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
days as (select cast(range as date) as date_day from range(date '2018-01-01', date '2025-01-16', interval 1 day)),
daily as (
    select cast(created_at as date) as date_day, sum(amount) as revenue, count(*) as n_payments
    from stg_payments where status = 'success' group by 1
)
select d.date_day, cast(coalesce(x.revenue, 0) as decimal(30,2)) as revenue, coalesce(x.n_payments, 0) as n_payments
from days d left join daily x on d.date_day = x.date_day
