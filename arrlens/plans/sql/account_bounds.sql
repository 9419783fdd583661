-- First and last live month per account.
with source_records as (select * from subscription_records),
-- include: arr_by_level_changes
select * from (select distinct account_id, first_active_month, last_active_month from series)
