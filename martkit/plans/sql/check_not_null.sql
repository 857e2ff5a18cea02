-- payments without an order id
select * from payments where orderid is null
