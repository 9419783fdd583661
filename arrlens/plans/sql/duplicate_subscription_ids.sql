-- Staged subscription ids occurring more than once.
with source_records as (select * from subscription_records),
-- include: arr_by_level_changes
select subscription_id as unique_field, count(*) as n_records
from staged where subscription_id is not null group by subscription_id having count(*) > 1
