-- Outcome of every raw record.
with source_records as (select * from subscription_records),
-- include: arr_by_level_changes
select case
         when start_date <= end_date and arr_usd >= 0 then 'staged'
         when start_date > end_date or arr_usd < 0 then 'quarantined'
         else 'dropped'
       end as outcome,
       count(*) as records
from typed group by 1
