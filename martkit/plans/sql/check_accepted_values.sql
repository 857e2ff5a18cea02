-- order states outside the accepted list
select status as value_field, count(*) as n_records from shop_orders
where status is not null and status not in ('completed', 'shipped', 'placed', 'returned', 'return_pending')
group by status
