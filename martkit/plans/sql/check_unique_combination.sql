-- (extract_no, id) pairs landing in more than one row
select extract_no, id, count(*) as n_records from customer_extracts group by extract_no, id having count(*) > 1
