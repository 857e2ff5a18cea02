-- extract rows that do not follow the previous extract number of their customer by one
select id, extract_no, previous_extract_no from (
    select id, extract_no, lag(extract_no) over (partition by id order by extract_no) as previous_extract_no
    from customer_extracts
) where previous_extract_no is not null and extract_no <> previous_extract_no + 1
