-- payments without batched_at and created, prefixed
select id as p_id, orderid as p_orderid, paymentmethod as p_paymentmethod, status as p_status, amount as p_amount
from payments
