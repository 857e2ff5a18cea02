-- payments whose cents lie outside 0..10,000,000
select * from payments where amount < 0 or amount > 10000000
