-- payment ids landing in more than one row
select id as unique_field, count(*) as n_records from payments where id is not null group by id having count(*) > 1
