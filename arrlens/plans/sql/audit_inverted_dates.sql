-- Records whose start date lies after their end date.
with source_records as (select * from subscription_records),
-- include: arr_by_level_changes
select * from typed where start_date > end_date
