-- five most frequent payment methods
select paymentmethod as value, count(*) as n_records from payments group by 1
order by n_records desc, value asc nulls first limit 5
