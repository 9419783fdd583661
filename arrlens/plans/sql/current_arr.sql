-- Total ARR in the latest month.
with source_records as (select * from subscription_records),
-- include: arr_by_level_changes
select date_month, sum(monthly_arr::decimal(18, 4))::double as current_arr
from known_fact where date_month = (select max(date_month) from known_fact)
group by date_month
