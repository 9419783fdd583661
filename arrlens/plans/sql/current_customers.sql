-- Paying accounts in the latest month.
with source_records as (select * from subscription_records),
-- include: arr_by_level_changes
select date_month, count(*) filter (where is_active) as current_customers
from known_fact where date_month = (select max(date_month) from known_fact)
group by date_month
