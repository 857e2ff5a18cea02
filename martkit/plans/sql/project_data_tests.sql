-- the fifteen declared data tests: failing rows (distinct values for unique and accepted values)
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
paid as (
    select order_id, sum(case when status = 'success' then amount end) as amount from stg_payments group by order_id
),
fct_orders as (
    select o.id as order_id, o.user_id as customer_id, o.order_date, coalesce(p.amount, 0) as amount
    from shop_orders o left join paid p on o.id = p.order_id where o.order_date > date '1900-01-01'
),
t as (
    select 'stg_customers.customer_id.unique' as test_name,
           (select count(*) from (select id from shop_customers where id is not null group by id having count(*) > 1)) as failures
    union all select 'stg_customers.customer_id.not_null', (select count(*) from shop_customers where id is null)
    union all select 'stg_orders.order_id.unique',
           (select count(*) from (select id from shop_orders where id is not null group by id having count(*) > 1))
    union all select 'stg_orders.order_id.not_null', (select count(*) from shop_orders where id is null)
    union all select 'stg_orders.status.accepted_values',
           (select count(distinct status) from shop_orders
            where status not in ('completed', 'shipped', 'placed', 'returned', 'return_pending'))
    union all select 'stg_orders.customer_id.relationships',
           (select count(*) from shop_orders o where o.user_id is not null
            and not exists (select 1 from shop_customers c where c.id = o.user_id))
    union all select 'payments.id.unique',
           (select count(*) from (select id from payments where id is not null group by id having count(*) > 1))
    union all select 'payments.id.not_null', (select count(*) from payments where id is null)
    union all select 'payments.orderid.not_null', (select count(*) from payments where orderid is null)
    union all select 'payments.paymentmethod.accepted_values',
           (select count(distinct paymentmethod) from payments
            where paymentmethod not in ('credit_card', 'coupon', 'bank_transfer', 'gift_card'))
    union all select 'fct_orders.order_id.unique',
           (select count(*) from (select order_id from fct_orders group by order_id having count(*) > 1))
    union all select 'fct_orders.order_id.not_null', (select count(*) from fct_orders where order_id is null)
    union all select 'fct_orders.customer_id.not_null', (select count(*) from fct_orders where customer_id is null)
    union all select 'fct_orders.amount.not_null', (select count(*) from fct_orders where amount is null)
    union all select 'payments.order_total.non_negative',
           (select count(*) from (select order_id from stg_payments group by order_id having sum(amount) < 0))
)
select test_name, cast(failures as bigint) as failures, case when failures = 0 then 'pass' else 'error' end as status
from t
