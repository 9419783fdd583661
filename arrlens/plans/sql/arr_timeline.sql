-- Every fact row's month, ARR and label, by month then account.
with source_records as (select * from subscription_records),
-- include: arr_by_level_changes
select date_month, monthly_arr, change_category from known_fact order by date_month, account_id
