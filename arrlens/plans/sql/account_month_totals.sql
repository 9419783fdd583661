-- ARR per account and month over live periods.
with source_records as (select * from subscription_records),
-- include: arr_by_level_changes
select account_id, date_month, monthly_arr::double as monthly_arr from (select * from series where live > 0)
