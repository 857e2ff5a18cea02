-- latest capture of each payment id
select * from payments
qualify row_number() over (
    partition by id order by batched_at desc nulls last, amount desc nulls last, status desc nulls last) = 1
