-- Gap-filled account-month series with the previous month's ARR.
with source_records as (select * from subscription_records),
-- include: arr_by_level_changes
select account_id, date_month, monthly_arr::double as monthly_arr, first_active_month,
       prev_arr::double as previous_month_arr
from series
