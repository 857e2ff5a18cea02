-- successful amounts per order, one column per method
with stg_payments as (
    select * from (
        select id as payment_id, orderid as order_id, paymentmethod as payment_method, status,
               cast(cast(amount as decimal(20,0)) * 0.01 as decimal(20,2)) as amount,
               created as created_at
        from payments
        qualify row_number() over (
            partition by id order by batched_at desc nulls last, amount desc nulls last, status desc nulls last) = 1
    ) where created_at > timestamp '1900-01-01 00:00:00'
), method_pivot as (
    select order_id,
           cast(sum(case when payment_method = 'credit_card' then amount else 0 end) as decimal(30,2)) as credit_card_amount,
           cast(sum(case when payment_method = 'coupon' then amount else 0 end) as decimal(30,2)) as coupon_amount,
           cast(sum(case when payment_method = 'bank_transfer' then amount else 0 end) as decimal(30,2)) as bank_transfer_amount,
           cast(sum(case when payment_method = 'gift_card' then amount else 0 end) as decimal(30,2)) as gift_card_amount,
           cast(sum(amount) as decimal(30,2)) as total_amount
    from stg_payments where status = 'success' group by order_id
)
select * from method_pivot
