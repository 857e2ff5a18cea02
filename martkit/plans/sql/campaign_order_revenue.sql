-- orders and revenue per campaign that the customer last came from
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
), inserted as (
    select id, min(changed_at) as ordered_at from order_changes where lower(op) = 'insert' group by id
), tagged as (
    select * from (
        select distinct view_id, viewed_at, customer_id,
               case when strpos(page_url, 'utm_source=') > 0 then nullif(split_part(substr(page_url, strpos(page_url, 'utm_source=') + length('utm_source=')), '&', 1), '') end as utm_source,
               case when strpos(page_url, 'utm_medium=') > 0 then nullif(split_part(substr(page_url, strpos(page_url, 'utm_medium=') + length('utm_medium=')), '&', 1), '') end as utm_medium,
               case when strpos(page_url, 'utm_campaign=') > 0 then nullif(split_part(substr(page_url, strpos(page_url, 'utm_campaign=') + length('utm_campaign=')), '&', 1), '') end as utm_campaign
        from page_views where customer_id <> 1
    ) where coalesce(utm_source, utm_medium, utm_campaign) is not null
), credited as (
    select s.id, t.utm_source, t.utm_medium, t.utm_campaign
    from src s join inserted i on s.id = i.id join tagged t on t.customer_id = s.user_id and t.viewed_at <= i.ordered_at
    qualify row_number() over (partition by s.id order by t.viewed_at desc, t.view_id desc) = 1
)
select c.utm_source, c.utm_medium, c.utm_campaign, count(*) as n_orders,
       cast(sum(coalesce(p.amount, 0)) as decimal(30,2)) as revenue
from src s left join credited c on s.id = c.id left join paid p on s.id = p.order_id
group by 1, 2, 3
