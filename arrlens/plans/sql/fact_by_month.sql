-- The fact table by month then account.
with source_records as (select * from subscription_records),
-- include: arr_by_level_changes
select * from known_fact order by date_month, account_id
