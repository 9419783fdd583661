-- The fact table with the month of the latest end date kept in the calendar.
with source_records as (select * from subscription_records),
-- include: arr_by_level_changes extra_months=1
select * from fact
