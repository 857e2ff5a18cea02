-- staged payments with the first failing validation rule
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
select s.*,
       case when s.order_id is null then 'null_order'
            when s.payment_method is null
              or s.payment_method not in ('credit_card', 'coupon', 'bank_transfer', 'gift_card') then 'bad_method'
            when s.status is null or s.status not in ('success', 'fail') then 'bad_status'
            when s.order_id not in (select id from known) then 'unknown_order'
       end as reason
from stg_payments s
