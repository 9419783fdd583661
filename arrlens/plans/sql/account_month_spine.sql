-- Every month of each account's life.
with source_records as (select * from subscription_records),
-- include: arr_by_level_changes
select * from (select account_id, date_month, first_active_month, last_active_month from series)
