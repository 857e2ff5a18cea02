-- customers scored by fifths of lifetime value and of number of orders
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
), dim as (
    select c.id as customer_id, coalesce(p.number_of_orders, 0) as number_of_orders,
           cast(coalesce(p.lifetime_value, 0) as decimal(30,2)) as lifetime_value
    from shop_customers c left join per_customer p on c.id = p.customer_id
), scored as (
    select customer_id,
           1 + (5 * (rank() over (order by lifetime_value) - 1)) // count(*) over () as value_score,
           1 + (5 * (rank() over (order by number_of_orders) - 1)) // count(*) over () as order_score
    from dim where number_of_orders > 0
)
select customer_id, number_of_orders, lifetime_value, value_score, order_score
from dim left join scored using (customer_id)
