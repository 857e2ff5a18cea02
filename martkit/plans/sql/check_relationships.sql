-- order customer keys with no customer row
select o.user_id as from_field from shop_orders o
where o.user_id is not null and not exists (select 1 from shop_customers c where c.id = o.user_id)
