-- payment rows and cents per method and status
select paymentmethod, status, count(*) as n_rows, cast(sum(amount) as bigint) as total_cents
from payments group by 1, 2
