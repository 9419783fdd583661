-- Repeated staged (account_id, product_line) pairs.
with source_records as (select * from subscription_records),
-- include: arr_by_level_changes
select account_id, product_line, count(*) as n_records
from staged group by account_id, product_line having count(*) > 1
