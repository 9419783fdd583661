-- Staged ARR by the month its periods end.
with source_records as (select * from subscription_records),
-- include: arr_by_level_changes
select date_trunc('month', end_date)::date as end_month, count(*) as expiring_periods,
       sum(arr_usd::decimal(18, 4))::double as expiring_arr, count(distinct account_id) as accounts
from staged group by 1
